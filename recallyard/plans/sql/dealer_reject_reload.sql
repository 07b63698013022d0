-- given: repair_feed = changes_with_dealer_rejects
-- uses: checked_changes current_dealers vehicle_golden_refresh
WITH changes AS (
    SELECT
        x.* REPLACE (
            qc_pass_flag = 'Y' AS qc_pass_flag,
            TRY_CAST(parts_cost AS DECIMAL(38, 9)) AS parts_cost,
            TRY_CAST(labour_hours AS DOUBLE) AS labour_hours
        ),
        campaign_key, dealer_key, vehicle_golden_key,
        campaign_key IS NOT NULL AND dealer_key IS NOT NULL AND vehicle_golden_key IS NOT NULL
            AS resolves,
        EXISTS (
            FROM campaign_dealers l
            WHERE l.campaign_id = x.campaign_id AND l.dealer_id = x.dealer_id
                AND l.region_code = d.region_code
        ) AS listed
    FROM checked_changes x
    LEFT JOIN recall_campaigns c ON c.campaign_id = x.campaign_id
    LEFT JOIN current_dealers d ON d.dealer_id = x.dealer_id
    LEFT JOIN vehicle_golden_refresh g ON g.vehicle_id = x.vehicle_id
    WHERE bad_columns = ''
),
latest AS (
    SELECT DISTINCT ON (repair_order_id, reject_id IS NULL) *
    FROM changes
    WHERE reject_id IS NULL OR (resolves AND listed)
    ORDER BY
        modified DESC, delivered DESC, campaign_id DESC, vehicle_id DESC, dealer_id DESC,
        technician_id DESC, repair_status DESC, qc_pass_flag DESC, started DESC, ended DESC,
        parts_cost DESC, labour_hours DESC, reject_id DESC
),
loadable AS (
    SELECT * FROM latest
    QUALIFY if(
        reject_id IS NULL,
        resolves AND modified > TIMESTAMP '2024-01-01',
        modified = max(modified) OVER (PARTITION BY repair_order_id)
    )
),
winners AS (
    SELECT DISTINCT ON (repair_order_id) * FROM loadable
    ORDER BY modified DESC, reject_id NULLS FIRST
),
sightings AS (
    SELECT repair_order_id, 1 AS turn, min(started) AS started
    FROM checked_changes
    WHERE reject_id IS NULL AND repair_order_id IS NOT NULL
    GROUP BY repair_order_id
),
keys AS (
    SELECT
        repair_order_id,
        100000 + row_number() OVER (ORDER BY turn, started NULLS FIRST, repair_order_id)
            AS repair_order_key
    FROM (
        FROM sightings
        UNION ALL
        SELECT repair_order_id, 2, started FROM winners ANTI JOIN sightings USING (repair_order_id)
    )
)
SELECT
    repair_order_id, repair_order_key, campaign_key, dealer_key, vehicle_golden_key,
    started AS repair_start_date, ended AS repair_end_date, repair_status, qc_pass_flag,
    technician_id, parts_cost, labour_hours, ended - started AS business_days_taken, reject_id
FROM winners
JOIN keys USING (repair_order_id)
