-- uses: vehicle_golden_refresh
WITH wanted AS (
    SELECT
        unnest((SELECT list(campaign_key) FROM recall_campaigns WHERE campaign_status = 'ACTIVE'))
            AS campaign_key,
        vehicle_golden_key
    FROM vehicle_golden_refresh
    WHERE recall_eligible_flag
)
SELECT
    (SELECT coalesce(max(campaign_vehicle_key), 0) FROM prior_enrolments)
        + row_number() OVER (ORDER BY campaign_key, vehicle_golden_key) AS campaign_vehicle_key,
    campaign_key, vehicle_golden_key, NULL::BIGINT AS customer_key,
    DATE '2025-07-01' AS enrolment_date, 'PENDING' AS status, NULL::BIGINT AS appointment_key,
    NULL::DOUBLE AS days_to_repair, NULL::DATE AS repair_completion_date,
    'DATAFORM' AS source_system,
    TIMESTAMP '2025-07-01' AS loaded_at, TIMESTAMP '2025-07-01' AS last_modified_at
FROM (FROM wanted EXCEPT SELECT campaign_key, vehicle_golden_key FROM prior_enrolments)
