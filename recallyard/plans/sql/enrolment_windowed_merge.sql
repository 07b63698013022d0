-- uses: incoming_enrolments
WITH merged AS (
    SELECT
        coalesce(
            s.campaign_vehicle_key,
            (SELECT coalesce(max(campaign_vehicle_key), 0) FROM prior_enrolments)
                + row_number() OVER (
                    PARTITION BY s.campaign_vehicle_key IS NULL
                    ORDER BY i.campaign_key, i.vehicle_golden_key
                )
        ) AS campaign_vehicle_key,
        i.*,
        if(s.campaign_vehicle_key IS NULL, 'INSERTED', 'UPDATED') AS merge_action
    FROM incoming_enrolments i
    LEFT JOIN (FROM prior_enrolments WHERE enrolment_date >= DATE '2025-04-02') s
        USING (campaign_key, vehicle_golden_key)
)
SELECT * FROM merged
UNION ALL
SELECT
    campaign_vehicle_key, campaign_key, vehicle_golden_key, customer_key, enrolment_date, status,
    'KEPT'
FROM prior_enrolments
ANTI JOIN merged USING (campaign_vehicle_key)
