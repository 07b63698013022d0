-- uses: completed_orders
WITH costed AS (
    SELECT
        repair_order_id, campaign_id, dealer_id, parts_cost,
        quantile_disc(parts_cost, 0.5) OVER (PARTITION BY campaign_id) AS median_cost
    FROM completed_orders
    WHERE campaign_id IS NOT NULL AND parts_cost IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY campaign_id) >= 10
)
SELECT
    *,
    quantile_disc(abs(parts_cost - median_cost), 0.5) OVER (PARTITION BY campaign_id)
        AS median_deviation
FROM costed
QUALIFY abs(parts_cost - median_cost) > 6 * median_deviation
