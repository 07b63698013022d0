-- uses: counting_changes
WITH spells AS (
    SELECT repair_order_id, last_modified_date, repair_status
    FROM counting_changes
    WINDOW w AS (PARTITION BY repair_order_id ORDER BY last_modified_date)
    QUALIFY row_number() OVER w = 1 OR repair_status IS DISTINCT FROM lag(repair_status) OVER w
),
moves AS (
    SELECT
        repair_order_id,
        repair_status AS from_status,
        lead(repair_status) OVER w AS to_status,
        date_diff('second', last_modified_date, lead(last_modified_date) OVER w) AS length
    FROM spells
    WINDOW w AS (PARTITION BY repair_order_id ORDER BY last_modified_date)
)
SELECT
    from_status, to_status,
    count(*) AS moves,
    count(DISTINCT repair_order_id) AS order_count,
    avg(length) AS mean_seconds,
    max(length) AS max_seconds
FROM moves
WHERE length IS NOT NULL
GROUP BY from_status, to_status
