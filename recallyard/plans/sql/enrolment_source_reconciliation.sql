-- uses: enrolment_latest_state
WITH stored AS (
    SELECT DISTINCT ON (campaign_id, vehicle_id) campaign_id, vehicle_id, status, enrolment_date
    FROM prior_enrolments
    JOIN recall_campaigns USING (campaign_key)
    JOIN vehicle_master ON vehicle_key = vehicle_golden_key
    ORDER BY campaign_vehicle_key DESC
)
SELECT
    campaign_id, vehicle_id,
    CASE
        WHEN x.status IS NULL THEN 'STORED_ONLY'
        WHEN s.enrolment_date IS NULL THEN 'SOURCE_ONLY'
        WHEN s.status IS NULL OR (s.status <> 'COMPLETED' AND s.status <> x.status)
            THEN 'STATUS_DIFFERS'
        WHEN s.enrolment_date <> x.enrolment_date THEN 'DATE_DIFFERS'
    END AS difference,
    s.status AS stored_status, x.status AS source_status,
    s.enrolment_date AS stored_date, x.enrolment_date AS source_date
FROM stored s
FULL JOIN enrolment_latest_state x USING (campaign_id, vehicle_id)
WHERE difference IS NOT NULL
