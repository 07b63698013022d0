-- uses: checked_exports
SELECT * EXCLUDE (enrolled, exported, usable), concat_ws(
    ',',
    CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
    CASE WHEN campaign_id IS NULL THEN 'campaign_id' END,
    CASE WHEN enrolled IS NULL THEN 'enrolment_date' END,
    CASE WHEN exported IS NULL THEN 'extract_date' END
) AS reject_reason
FROM checked_exports
WHERE NOT usable
