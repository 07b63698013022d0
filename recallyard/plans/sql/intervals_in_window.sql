-- The extract without the intervals that would correct a stored one before the window.
SELECT * FROM ownership_extract
ANTI JOIN (FROM vehicle_ownership WHERE ownership_start_date < DATE '2025-01-02')
    USING (vehicle_id, ownership_start_date)
