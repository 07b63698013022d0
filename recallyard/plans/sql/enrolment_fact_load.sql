-- uses: stored_enrolments incoming_enrolments
SELECT s.*
FROM stored_enrolments s
ANTI JOIN incoming_enrolments USING (campaign_key, vehicle_golden_key)
UNION ALL BY NAME
SELECT
    i.*,
    coalesce(
        s.campaign_vehicle_key,
        (SELECT coalesce(max(campaign_vehicle_key), 0) FROM stored_enrolments) + row_number() OVER (
            PARTITION BY s.campaign_vehicle_key IS NULL
            ORDER BY i.campaign_key, i.vehicle_golden_key
        )
    ) AS campaign_vehicle_key,
    'SSIS_STREAM_B_DATAFORM' AS source_system,
    TIMESTAMP '2025-07-01' AS loaded_at,
    TIMESTAMP '2025-07-01' AS last_modified_at
FROM incoming_enrolments i
LEFT JOIN stored_enrolments s USING (campaign_key, vehicle_golden_key)
