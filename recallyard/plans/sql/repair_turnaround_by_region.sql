-- uses: completed_orders repair_business_days current_dealers
WITH placed AS (
    SELECT
        region_code,
        date_trunc('month', o.repair_end_date)::DATE AS month_start,
        business_days,
        count(*) OVER (PARTITION BY region_code, month_start ORDER BY business_days) AS no_slower,
        count(*) OVER (PARTITION BY region_code, month_start) AS repairs
    FROM completed_orders o
    JOIN repair_business_days USING (repair_order_id)
    JOIN current_dealers USING (dealer_id)
    WHERE calendar_days >= 0
)
SELECT
    region_code, month_start, repairs,
    min(business_days) FILTER (no_slower * 2 >= repairs) AS p50_days,
    min(business_days) FILTER (no_slower * 10 >= repairs * 9) AS p90_days,
    count(*) FILTER (business_days <= 5) / repairs AS within_target_share
FROM placed
GROUP BY region_code, month_start, repairs
