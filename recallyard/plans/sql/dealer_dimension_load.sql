-- uses: dealer_staging_load
SELECT
    row_number() OVER (ORDER BY dealer_id, load_date) AS dealer_key,
    dealer_id, dealer_name, dealer_type, region_code, country_code, parent_dealer_id,
    parent_dealer_id IS NULL AS is_root,
    load_date AS effective_from,
    lead(load_date) OVER (PARTITION BY dealer_id ORDER BY load_date) AS effective_to,
    effective_to IS NULL AS is_current,
    'ORACLE_DW' AS source_system,
    loaded_at
FROM dealer_staging_load
WHERE load_date > DATE '2020-01-01'
