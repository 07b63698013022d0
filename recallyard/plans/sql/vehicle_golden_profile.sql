SELECT
    coalesce(vehicle_key, ownership_key) AS vehicle_golden_key,
    coalesce(m.vehicle_id, o.vehicle_id) AS vehicle_id,
    make, model, model_year, engine_type, build_date, recall_eligible_flag,
    current_owner_customer_key, ownership_start_date, transfer_reason,
    if(vehicle_key IS NULL, 'OWNERSHIP_ONLY', if(ownership_key IS NULL, 'MASTER_ONLY', 'COMPLETE'))
        AS completeness_state,
    TIMESTAMP '2025-07-01' AS refreshed_at
FROM vehicle_master m
FULL JOIN vehicle_ownership o ON o.vehicle_id = if(m.is_current, m.vehicle_id, NULL)
