-- uses: checked_changes
SELECT repair_order_id, last_modified_date, bad_columns AS reject_reason
FROM checked_changes
WHERE bad_columns <> ''
