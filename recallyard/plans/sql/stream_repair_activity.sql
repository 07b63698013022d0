-- uses: repair_feed_typed
SELECT
    time_bucket(INTERVAL 4 HOUR, last_modified_date) AS period_start,
    campaign_id,
    count(*) AS changes,
    count(*) FILTER (repair_status = 'OPEN') AS opened,
    count(*) FILTER (repair_status = 'COMPLETED') AS completed,
    count(*) FILTER (repair_status = 'CANCELLED') AS cancelled,
    count(*) FILTER (repair_status = 'COMPLETED' AND NOT qc_pass_flag) AS failed_checks,
    max(date_diff('second', last_modified_date, extract_timestamp)) AS max_delay_seconds
FROM repair_feed_typed
GROUP BY period_start, campaign_id
