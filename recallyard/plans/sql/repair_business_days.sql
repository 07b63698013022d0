-- uses: repair_latest_state
SELECT
    repair_order_id, repair_start_date, repair_end_date,
    repair_end_date - repair_start_date AS calendar_days,
    len(list_filter(
        generate_series(repair_start_date + 1, repair_end_date, INTERVAL 1 DAY),
        lambda d: isodow(d) <= 5
            AND strftime(d, '%m-%d') NOT IN ('01-01', '05-01', '12-25', '12-26')
    )) AS business_days
FROM repair_latest_state
