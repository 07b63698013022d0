WITH incoming AS (
    SELECT DISTINCT ON (vehicle_id, ownership_start_date) *, true AS merged
    FROM ownership_extract
    WHERE vehicle_id IS NOT NULL AND ownership_start_date > DATE '2018-01-01'
    ORDER BY
        customer_key DESC, owner_type DESC, transfer_reason DESC, ownership_end_date DESC,
        registration_number DESC, registration_country DESC
),
upserted AS (
    SELECT
        coalesce(
            s.ownership_key,
            (SELECT coalesce(max(ownership_key), 0) FROM vehicle_ownership) + row_number() OVER (
                PARTITION BY s.ownership_key IS NULL ORDER BY vehicle_id, ownership_start_date
            )
        ) AS ownership_key,
        vehicle_id,
        if(merged, i.customer_key, s.current_owner_customer_key) AS current_owner_customer_key,
        if(merged, i.owner_type, s.owner_type) AS owner_type,
        if(merged, i.transfer_reason, s.transfer_reason) AS transfer_reason,
        ownership_start_date,
        coalesce(i.ownership_end_date, s.ownership_end_date) AS given_end,
        if(merged, i.registration_number, s.registration_number) AS registration_number,
        if(merged, i.registration_country, s.registration_country) AS registration_country,
        if(merged, 'SQL_SERVER_DW', s.source_system) AS source_system,
        if(merged, TIMESTAMP '2025-07-01', s.loaded_at AT TIME ZONE 'UTC') AS loaded_at
    FROM vehicle_ownership s
    FULL JOIN incoming i USING (vehicle_id, ownership_start_date)
)
SELECT
    ownership_key, vehicle_id, current_owner_customer_key, owner_type, transfer_reason,
    ownership_start_date,
    coalesce(given_end, (
        SELECT min(later.ownership_start_date) FROM upserted later
        WHERE later.vehicle_id = u.vehicle_id AND later.given_end IS NULL
            AND later.ownership_start_date > u.ownership_start_date
    )) AS ownership_end_date,
    given_end IS NULL AND ownership_start_date
        = max(ownership_start_date) OVER (PARTITION BY vehicle_id, given_end) AS is_current_owner,
    registration_number, registration_country, source_system, loaded_at
FROM upserted u
