-- uses: history_rows
SELECT
    table_name, vehicle_id,
    count(*) AS current_rows, min(start_date) AS first_start, max(start_date) AS last_start
FROM history_rows
WHERE flag
GROUP BY table_name, vehicle_id
HAVING count(*) > 1
