-- uses: history_rows
WITH followed AS (
    SELECT *, (
        SELECT min(later.start_date) FROM history_rows later
        WHERE later.table_name = h.table_name AND later.vehicle_id = h.vehicle_id
            AND later.start_date > h.start_date
    ) AS next_start
    FROM history_rows h
),
judged AS (
    SELECT table_name, row_key, vehicle_id, unnest([
        if(end_date < start_date, 'REVERSED', NULL),
        if(flag IS NULL OR flag <> (end_date IS NULL), 'WRONG_FLAG', NULL),
        if(end_date IS NULL AND next_start IS NOT NULL, 'UNCLOSED', NULL),
        if(end_date > next_start, 'OVERLAP', NULL),
        if(end_date < next_start, 'GAP', NULL)
    ]) AS fault, start_date, end_date, next_start
    FROM followed
)
SELECT * FROM judged WHERE fault IS NOT NULL
