-- uses: dealer_staging_load
SELECT * EXCLUDE (stg_id, batch_id, loaded_at) FROM dealer_staging_load
