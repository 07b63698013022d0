-- uses: kept_vehicle_changes
SELECT m.* REPLACE (m.loaded_at AT TIME ZONE 'UTC' AS loaded_at)
FROM vehicle_master m
ANTI JOIN kept_vehicle_changes USING (vehicle_id)
UNION ALL BY NAME
SELECT
    *,
    true AS is_current,
    (SELECT coalesce(max(vehicle_key), 0) FROM vehicle_master)
        + row_number() OVER (ORDER BY vehicle_id) AS vehicle_key
FROM (SELECT DISTINCT ON (vehicle_id) * FROM kept_vehicle_changes ORDER BY effective_from DESC)
