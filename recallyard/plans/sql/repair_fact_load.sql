-- uses: stream_repair_changes repair_key_registry
SELECT
    k.repair_order_key,
    f.* EXCLUDE (repair_order_id),
    'SERVICE_SCHED_OLTP' AS source_system,
    TIMESTAMP '2025-07-01' AS loaded_at,
    TIMESTAMP '2025-07-01' AS last_modified_at
FROM stream_repair_changes f
JOIN repair_key_registry k USING (repair_order_id)
