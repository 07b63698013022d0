-- uses: completed_orders
WITH dated AS (
    SELECT
        *,
        year(repair_end_date + INTERVAL 9 MONTH) AS fiscal_year,
        quarter(repair_end_date + INTERVAL 9 MONTH) AS fiscal_quarter
    FROM completed_orders
    SEMI JOIN recall_campaigns USING (campaign_id)
    WHERE repair_end_date IS NOT NULL
)
SELECT
    3 - grouping(campaign_id) - grouping(fiscal_year) - grouping(fiscal_quarter) AS detail_level,
    campaign_id, fiscal_year, fiscal_quarter,
    count(*) AS repairs,
    count(*) - count(parts_cost) AS uncosted,
    coalesce(sum(parts_cost), 0) AS parts_cost,
    coalesce(sum(labour_hours), 0) AS labour_hours
FROM dated
GROUP BY ROLLUP (campaign_id, fiscal_year, fiscal_quarter)
HAVING count(*) > 0
