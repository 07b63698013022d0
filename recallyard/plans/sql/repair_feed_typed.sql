-- uses: checked_changes
SELECT
    repair_order_id, campaign_id, vehicle_id, dealer_id, technician_id, repair_status,
    qc_pass_flag = 'Y' AS qc_pass_flag,
    started AS repair_start_date,
    ended AS repair_end_date,
    TRY_CAST(parts_cost AS DECIMAL(38, 9)) AS parts_cost,
    TRY_CAST(labour_hours AS DOUBLE) AS labour_hours,
    modified AS last_modified_date,
    delivered AS extract_timestamp
FROM checked_changes
WHERE bad_columns = ''
