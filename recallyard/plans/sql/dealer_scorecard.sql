-- uses: current_dealers repair_latest_state
WITH scores AS (
    SELECT
        d.dealer_id,
        d.region_code,
        count(o.repair_order_id) AS order_count,
        count(*) FILTER (repair_status = 'COMPLETED') AS completed,
        count(*) FILTER (repair_status = 'COMPLETED' AND qc_pass_flag) AS passed,
        passed / nullif(completed, 0) AS pass_rate,
        median(repair_end_date - repair_start_date) FILTER (repair_status = 'COMPLETED')
            AS median_days,
        coalesce(sum(parts_cost) FILTER (repair_status = 'COMPLETED'), 0) AS parts_cost
    FROM current_dealers d
    LEFT JOIN repair_latest_state o USING (dealer_id)
    GROUP BY d.dealer_id, d.region_code
)
SELECT *, rank() OVER (PARTITION BY region_code ORDER BY passed DESC) AS region_rank FROM scores
