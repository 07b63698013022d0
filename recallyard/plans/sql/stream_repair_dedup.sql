-- uses: checked_changes
SELECT DISTINCT * EXCLUDE (extract_timestamp, started, ended, modified, delivered, bad_columns)
FROM checked_changes
WHERE repair_order_id IS NOT NULL AND modified IS NOT NULL
