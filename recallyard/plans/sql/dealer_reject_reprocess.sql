-- uses: dealer_assignment_rejects repair_latest_state current_dealers vehicle_golden_refresh
WITH tidied AS (
    SELECT repair_order_id, translate(
        trim(COLUMNS(['campaign_id', 'dealer_id', 'vehicle_id']), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
    FROM repair_latest_state
    SEMI JOIN dealer_assignment_rejects USING (repair_order_id)
)
SELECT
    t.repair_order_id, t.campaign_id, t.dealer_id,
    CASE
        WHEN count(d.dealer_id) = 0 THEN 'INVALID_DEALER'
        WHEN count(l.dealer_id) = 0 THEN 'DEALER_NOT_ENROLLED'
        WHEN bool_or(l.region_code = d.region_code) IS NOT TRUE THEN 'REGION_MISMATCH'
        WHEN count(c.campaign_key) = 0 OR count(g.vehicle_golden_key) = 0 THEN 'UNRESOLVED'
        ELSE 'RECOVERED'
    END AS outcome,
    outcome = 'RECOVERED' AS reprocessed_flag,
    if(reprocessed_flag, TIMESTAMP '2025-07-01', NULL) AS reprocessed_at
FROM tidied t
LEFT JOIN current_dealers d ON d.dealer_id = t.dealer_id
LEFT JOIN campaign_dealers l ON l.dealer_id = t.dealer_id AND l.campaign_id = t.campaign_id
LEFT JOIN recall_campaigns c ON c.campaign_id = t.campaign_id
LEFT JOIN vehicle_golden_refresh g ON g.vehicle_id = t.vehicle_id
GROUP BY t.repair_order_id, t.campaign_id, t.dealer_id
