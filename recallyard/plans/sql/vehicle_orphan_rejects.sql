WITH built AS (SELECT vehicle_id FROM vehicle_master WHERE is_current),
owned AS (SELECT vehicle_id FROM vehicle_ownership WHERE is_current_owner),
orphans AS (
    SELECT vehicle_id, 'MASTER_ONLY' AS state FROM (FROM built EXCEPT FROM owned)
    UNION ALL
    SELECT vehicle_id, 'OWNERSHIP_ONLY' FROM (FROM owned EXCEPT FROM built)
)
SELECT
    vehicle_id,
    'DATAFORM' AS source_system,
    'PKG_MERGE_VEHICLE_GOLDEN' AS source_table,
    vehicle_id || ' — ' || state AS reject_reason,
    TIMESTAMP '2025-07-01' AS rejected_at,
    false AS reprocessed_flag
FROM orphans
