SELECT
    source_table, reject_reason,
    count(*) AS rejects,
    count(*) FILTER (reprocessed_flag IS NOT TRUE) AS open_rejects,
    min(rejected_at AT TIME ZONE 'UTC') FILTER (reprocessed_flag IS NOT TRUE) AS oldest_open_at,
    count(*) FILTER (
        reprocessed_flag IS NOT TRUE AND rejected_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    ) AS overdue,
    avg((epoch_us(reprocessed_at) - epoch_us(rejected_at)) / 3.6e9) FILTER (reprocessed_flag)
        AS mean_hours_to_reprocess,
    rank() OVER (PARTITION BY source_table ORDER BY open_rejects DESC) AS backlog_rank
FROM reject_log
GROUP BY source_table, reject_reason
