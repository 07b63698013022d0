WITH entries (log_name, log_date, days_kept) AS (
    SELECT 'reject_log', (rejected_at AT TIME ZONE 'UTC')::DATE, 180 FROM reject_log
    UNION ALL
    SELECT 'batch_log', run_date, 365 FROM batch_log
)
SELECT
    log_name, log_date,
    count(*) AS rows_before,
    count(*) FILTER (log_date > DATE '2025-07-01' - days_kept) AS rows_after
FROM entries
GROUP BY log_name, log_date
