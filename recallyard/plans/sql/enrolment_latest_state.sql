-- uses: checked_exports
SELECT
    campaign_id, vehicle_id, coalesce(enrolment_status, 'PENDING') AS status,
    enrolled AS enrolment_date, exclusion_reason, source_system, exported AS extract_date
FROM checked_exports
WHERE usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY campaign_id, vehicle_id
    ORDER BY
        exported DESC, enrolment_status DESC, enrolled DESC, exclusion_reason DESC,
        source_system DESC
)
