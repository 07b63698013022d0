-- uses: repair_latest_state
SELECT DISTINCT ON (repair_order_id)
    repair_order_id, r.vehicle_id, repair_start_date,
    count(ownership_key) OVER (PARTITION BY repair_order_id) AS covering_rows,
    ownership_key, current_owner_customer_key AS customer_key, owner_type
FROM repair_latest_state r
LEFT JOIN vehicle_ownership o
    ON o.vehicle_id = r.vehicle_id
    AND ownership_start_date <= repair_start_date
    AND coalesce(ownership_end_date, DATE 'infinity') > repair_start_date
ORDER BY ownership_start_date DESC, ownership_key DESC
