-- The one build record that counts for each vehicle and start.
SELECT DISTINCT ON (vehicle_id, effective_from)
    * EXCLUDE (extracted_at), 'ORACLE_WH' AS source_system, TIMESTAMP '2025-07-01' AS loaded_at
FROM vehicle_changes
WHERE vehicle_id IS NOT NULL AND effective_from IS NOT NULL
ORDER BY
    extracted_at DESC, make DESC, model DESC, model_year DESC, engine_type DESC,
    transmission_type DESC, build_date DESC, recall_eligible_flag DESC
