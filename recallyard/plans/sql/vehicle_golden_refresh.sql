WITH builds AS (
    SELECT DISTINCT ON (vehicle_id) * FROM vehicle_master
    WHERE is_current
    ORDER BY effective_from DESC, vehicle_key DESC
),
owners AS (
    SELECT DISTINCT ON (vehicle_id) * FROM vehicle_ownership
    WHERE is_current_owner
    ORDER BY ownership_start_date DESC, ownership_key DESC
)
SELECT
    vehicle_key AS vehicle_golden_key, vehicle_id, make, model, model_year, engine_type, build_date,
    recall_eligible_flag, current_owner_customer_key, ownership_start_date, transfer_reason,
    owner_type, 'COMPLETE' AS completeness_state, TIMESTAMP '2025-07-01' AS refreshed_at
FROM builds
JOIN owners USING (vehicle_id)
