-- uses: vehicle_golden_refresh
SELECT
    campaign_vehicle_key, campaign_key, e.vehicle_golden_key, m.vehicle_id,
    g.vehicle_golden_key AS current_golden_key,
    CASE
        WHEN m.vehicle_id IS NULL THEN 'UNKNOWN_KEY'
        WHEN g.vehicle_id IS NULL THEN 'NOT_GOLDEN'
        ELSE 'SUPERSEDED'
    END AS cause,
    EXISTS (
        FROM prior_enrolments again
        WHERE again.campaign_key = e.campaign_key
            AND again.vehicle_golden_key = g.vehicle_golden_key
    ) AS enrolled_again
FROM prior_enrolments e
LEFT JOIN vehicle_master m ON m.vehicle_key = e.vehicle_golden_key
LEFT JOIN vehicle_golden_refresh g ON g.vehicle_id = m.vehicle_id
WHERE e.vehicle_golden_key NOT IN (SELECT vehicle_golden_key FROM vehicle_golden_refresh)
