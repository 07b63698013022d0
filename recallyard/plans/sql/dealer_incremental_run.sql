-- uses: checked_records dealer_dimension_load
WITH staged AS (
    SELECT dealer_id, load_day, if(file_date <= DATE '2024-01-01', 1, 2) AS run
    FROM checked_records
    WHERE is_valid
),
version_keys AS (
    SELECT
        dealer_id, load_day AS effective_from,
        row_number() OVER (ORDER BY min(run), dealer_id, load_day) AS version_key
    FROM staged
    WHERE load_day > DATE '2020-01-01'
    GROUP BY dealer_id, load_day
),
registry AS (
    SELECT
        dealer_id,
        1000 + row_number() OVER (ORDER BY min((run, load_day)), dealer_id) AS registry_key
    FROM staged
    GROUP BY dealer_id
)
SELECT
    version_key AS dealer_key, registry_key, dealer_id, dealer_name, dealer_type, region_code,
    country_code, parent_dealer_id, is_root, effective_from, effective_to, is_current
FROM dealer_dimension_load
JOIN version_keys USING (dealer_id, effective_from)
JOIN registry USING (dealer_id)
