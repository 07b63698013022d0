-- uses: vehicle_golden_refresh
SELECT
    3 - grouping(make) - grouping(model) - grouping(model_year) AS detail_level,
    make, model, model_year,
    count(*) AS vehicles,
    count(*) FILTER (recall_eligible_flag) AS eligible_vehicles,
    count(DISTINCT current_owner_customer_key) AS owners
FROM vehicle_golden_refresh
GROUP BY ROLLUP (make, model, model_year)
HAVING count(*) > 0
