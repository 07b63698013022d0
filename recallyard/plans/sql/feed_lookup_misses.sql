-- uses: vehicle_golden_refresh current_dealers
WITH used (feed_name, column_name, id) AS (
    SELECT 'enrolment_feed', 'campaign_id', campaign_id FROM enrolment_feed
    UNION ALL SELECT 'enrolment_feed', 'vehicle_id', vehicle_id FROM enrolment_feed
    UNION ALL SELECT 'repair_feed', 'campaign_id', campaign_id FROM repair_feed
    UNION ALL SELECT 'repair_feed', 'vehicle_id', vehicle_id FROM repair_feed
    UNION ALL SELECT 'repair_feed', 'dealer_id', dealer_id FROM repair_feed
),
known (column_name, id) AS (
    SELECT 'campaign_id', campaign_id FROM recall_campaigns
    UNION ALL SELECT 'vehicle_id', vehicle_id FROM vehicle_golden_refresh
    UNION ALL SELECT 'dealer_id', dealer_id FROM current_dealers
),
missing AS (
    SELECT feed_name, column_name, id AS missing_id, count(*) AS row_count
    FROM used
    ANTI JOIN known USING (column_name, id)
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM known k
    WHERE k.column_name = m.column_name AND k.id = translate(
        trim(missing_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
) AS fixable
FROM missing m
