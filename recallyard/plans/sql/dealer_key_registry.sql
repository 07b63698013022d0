-- uses: dealer_staging_load
SELECT
    1000 + row_number() OVER (ORDER BY min(load_date), dealer_id) AS dealer_key,
    dealer_id,
    min(load_date) AS first_seen_date,
    TIMESTAMP '2025-07-01' AS generated_at
FROM dealer_staging_load
GROUP BY dealer_id
