-- uses: dealer_staging_load dealer_validation_rejects checked_exports incoming_enrolments
-- uses: repair_fact_load repair_feed_quarantine
WITH jobs (position, batch_name, rows_extracted, rows_loaded, rows_rejected) AS (
    SELECT
        1, 'dealer_staging_load', (SELECT count(*) FROM dealer_feed),
        (SELECT count(*) FROM dealer_staging_load), (SELECT count(*) FROM dealer_validation_rejects)
    UNION ALL
    SELECT
        2, 'enrolment_fact_load', (SELECT count(*) FROM enrolment_feed),
        (SELECT count(*) FROM incoming_enrolments),
        (SELECT count(*) FROM checked_exports WHERE NOT usable)
    UNION ALL
    SELECT
        3, 'repair_fact_load', (SELECT count(*) FROM repair_feed),
        (SELECT count(*) FROM repair_fact_load), (SELECT count(*) FROM repair_feed_quarantine)
)
SELECT
    (SELECT coalesce(max(batch_id), 0) FROM batch_log) + position AS batch_id,
    batch_name, 'SUCCESS' AS status, rows_extracted, rows_loaded, rows_rejected,
    rows_extracted - rows_loaded - rows_rejected AS rows_skipped,
    NULL::VARCHAR AS error_message, DATE '2025-07-01' AS run_date
FROM jobs
