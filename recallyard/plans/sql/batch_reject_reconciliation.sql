SELECT
    batch_id, batch_name, rows_rejected,
    count(reject_id) AS rejects_found,
    rows_extracted - rows_loaded - rows_rejected AS rows_unaccounted,
    CASE
        WHEN batch_name IS NULL THEN 'NOT_LOGGED'
        WHEN rows_unaccounted IS NULL THEN 'COUNTS_MISSING'
        WHEN rejects_found <> rows_rejected THEN 'REJECTS_DIFFER'
        WHEN rows_unaccounted <> 0 THEN 'UNBALANCED'
        ELSE 'OK'
    END AS verdict
FROM batch_log
FULL JOIN reject_log USING (batch_id)
WHERE batch_id IS NOT NULL
GROUP BY batch_id, batch_name, rows_extracted, rows_loaded, rows_rejected
