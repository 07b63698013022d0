-- uses: repair_latest_state current_dealers vehicle_golden_refresh
SELECT * FROM (
    SELECT
        repair_order_id, campaign_key, vehicle_golden_key, o.dealer_id,
        CASE
            WHEN d.dealer_id IS NULL THEN 'INVALID_DEALER'
            WHEN NOT EXISTS (
                FROM campaign_dealers l
                WHERE l.campaign_id = o.campaign_id AND l.dealer_id = o.dealer_id
            ) THEN 'DEALER_NOT_ENROLLED'
            WHEN NOT EXISTS (
                FROM campaign_dealers l
                WHERE l.campaign_id = o.campaign_id AND l.dealer_id = o.dealer_id
                    AND l.region_code = d.region_code
            ) THEN 'REGION_MISMATCH'
        END AS reject_code,
        TIMESTAMP '2025-07-01' AS rejected_at,
        false AS reprocessed_flag
    FROM repair_latest_state o
    LEFT JOIN current_dealers d ON d.dealer_id = o.dealer_id
    LEFT JOIN recall_campaigns c ON c.campaign_id = o.campaign_id
    LEFT JOIN vehicle_golden_refresh g ON g.vehicle_id = o.vehicle_id
)
WHERE reject_code IS NOT NULL
