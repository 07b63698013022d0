-- Both vehicle histories under common column names.
SELECT
    'vehicle_master' AS table_name, vehicle_key AS row_key, vehicle_id,
    effective_from AS start_date, effective_to AS end_date, is_current AS flag
FROM vehicle_master
UNION ALL
SELECT
    'vehicle_ownership', ownership_key, vehicle_id,
    ownership_start_date, ownership_end_date, is_current_owner
FROM vehicle_ownership
