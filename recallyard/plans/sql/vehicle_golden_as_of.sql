WITH builds AS (
    SELECT DISTINCT ON (vehicle_id) * FROM vehicle_master
    WHERE effective_from <= '2024-01-01' AND coalesce(effective_to > '2024-01-01', true)
    ORDER BY effective_from DESC, vehicle_key DESC
),
owners AS (
    SELECT DISTINCT ON (vehicle_id) * FROM vehicle_ownership
    WHERE ownership_start_date <= '2024-01-01' AND coalesce(ownership_end_date > '2024-01-01', true)
    ORDER BY ownership_start_date DESC, ownership_key DESC
)
SELECT
    vehicle_id,
    if(vehicle_key IS NULL, 'OWNERSHIP_ONLY', if(ownership_key IS NULL, 'MASTER_ONLY', 'COMPLETE'))
        AS completeness_state,
    vehicle_key, make, model, model_year, recall_eligible_flag,
    ownership_key, current_owner_customer_key, owner_type, ownership_start_date
FROM builds
FULL JOIN owners USING (vehicle_id)
