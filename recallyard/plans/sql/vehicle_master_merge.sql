-- uses: kept_vehicle_changes
WITH upserted AS (
    SELECT m.* REPLACE (m.loaded_at AT TIME ZONE 'UTC' AS loaded_at)
    FROM vehicle_master m
    ANTI JOIN kept_vehicle_changes USING (vehicle_id, effective_from)
    UNION ALL BY NAME
    SELECT
        c.*,
        coalesce(
            m.vehicle_key,
            (SELECT coalesce(max(vehicle_key), 0) FROM vehicle_master) + row_number() OVER (
                PARTITION BY m.vehicle_key IS NULL ORDER BY c.vehicle_id, c.effective_from
            )
        ) AS vehicle_key
    FROM kept_vehicle_changes c
    LEFT JOIN vehicle_master m USING (vehicle_id, effective_from)
),
chained AS (
    SELECT
        *,
        vehicle_id IN (SELECT vehicle_id FROM kept_vehicle_changes) AS touched,
        lead(effective_from) OVER (PARTITION BY vehicle_id ORDER BY effective_from, vehicle_key)
            AS next_from
    FROM upserted
)
SELECT * EXCLUDE (touched, next_from) REPLACE (
    if(touched, next_from, effective_to) AS effective_to,
    if(touched, next_from IS NULL, is_current) AS is_current
)
FROM chained
