-- The stored intervals with what a merge over the last 180 days does to each.
SELECT *, CASE
    WHEN ownership_start_date <= DATE '2018-01-01' OR NOT EXISTS (
        FROM ownership_extract x
        WHERE x.vehicle_id = s.vehicle_id AND x.ownership_start_date = s.ownership_start_date
    ) THEN 'KEPT'
    WHEN ownership_start_date < DATE '2025-01-02' THEN 'REFUSED'
    ELSE 'UPDATED'
END AS merge_action
FROM vehicle_ownership s
