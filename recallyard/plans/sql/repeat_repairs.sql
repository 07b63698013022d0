-- uses: completed_orders
SELECT
    repair_order_id, campaign_id, vehicle_id,
    row_number() OVER visits AS visit_number,
    lag(repair_order_id) OVER visits AS previous_order_id,
    lag(qc_pass_flag) OVER visits AS previous_passed,
    repair_start_date - lag(repair_end_date) OVER visits AS days_since_previous,
    dealer_id = lag(dealer_id) OVER visits AS same_dealer
FROM completed_orders
WHERE campaign_id IS NOT NULL AND vehicle_id IS NOT NULL
WINDOW visits AS (PARTITION BY campaign_id, vehicle_id ORDER BY repair_start_date, repair_order_id)
QUALIFY visit_number > 1
