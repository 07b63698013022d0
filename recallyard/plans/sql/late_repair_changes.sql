-- uses: repair_feed_typed
WITH delivered AS (
    SELECT
        repair_order_id, last_modified_date,
        time_bucket(INTERVAL 4 HOUR, extract_timestamp) + INTERVAL 4 HOUR AS run_time
    FROM repair_feed_typed
    WHERE extract_timestamp IS NOT NULL
),
marked AS (
    SELECT DISTINCT ON (repair_order_id, last_modified_date)
        *,
        max(last_modified_date) OVER (
            ORDER BY run_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM delivered
    ORDER BY run_time
)
SELECT *, date_diff('second', last_modified_date, mark) AS seconds_behind
FROM marked
WHERE last_modified_date > TIMESTAMP '2024-01-01' AND last_modified_date <= mark
