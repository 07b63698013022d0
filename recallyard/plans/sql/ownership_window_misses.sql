SELECT DISTINCT ON (ownership_key)
    ownership_key, vehicle_id, ownership_start_date,
    DATE '2025-01-02' - ownership_start_date AS days_outside_window,
    s.ownership_end_date IS NULL AND x.ownership_end_date IS NULL AS both_open
FROM vehicle_ownership s
JOIN ownership_extract x USING (vehicle_id, ownership_start_date)
WHERE ownership_start_date > DATE '2018-01-01' AND days_outside_window > 0
ORDER BY x.customer_key DESC, x.owner_type DESC, x.transfer_reason DESC, x.ownership_end_date DESC
