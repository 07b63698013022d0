WITH runs AS (
    SELECT
        *,
        date_trunc('month', run_date)::DATE AS month_start,
        coalesce(status = 'FAILED', false) AS has_failed,
        if(end_time > start_time, (epoch_us(end_time) - epoch_us(start_time)) // 1000000, NULL)
            AS length,
        row_number() OVER (PARTITION BY batch_name, month_start ORDER BY start_time, batch_id)
            - row_number() OVER (
                PARTITION BY batch_name, month_start, has_failed ORDER BY start_time, batch_id
            ) AS streak
    FROM batch_log
),
measured AS (
    SELECT
        *,
        count(*) FILTER (has_failed) OVER (PARTITION BY batch_name, month_start, streak)
            AS in_a_row,
        count(length) OVER (PARTITION BY batch_name, month_start ORDER BY length) AS no_longer,
        count(length) OVER (PARTITION BY batch_name, month_start) AS timed,
        (
            SELECT count(*) FROM runs other
            WHERE other.batch_name = r.batch_name AND other.month_start = r.month_start
                AND other.start_time <= r.start_time AND other.end_time > r.start_time
        ) AS concurrent
    FROM runs r
)
SELECT
    batch_name, month_start,
    count(*) AS runs,
    count(*) FILTER (has_failed) AS failed,
    max(in_a_row) AS longest_failure_streak,
    min(length) FILTER (no_longer * 100 >= timed * 95) AS p95_seconds,
    max(concurrent) AS peak_concurrent
FROM measured
GROUP BY batch_name, month_start
