-- uses: repair_feed_typed
-- The latest change of each order that each of three runs takes after its mark.
WITH seen AS (
    SELECT *, unnest(range(
        CASE
            WHEN extract_timestamp < TIMESTAMP '2024-07-01' THEN 1
            WHEN extract_timestamp < TIMESTAMP '2025-01-01' THEN 2
            ELSE 3
        END, 4
    )) AS run_number
    FROM repair_feed_typed
    WHERE last_modified_date > TIMESTAMP '2024-01-01'
),
marks AS (
    SELECT run_number + 1 AS run_number, max(last_modified_date) AS mark FROM seen GROUP BY 1
)
SELECT DISTINCT ON (repair_order_id, run_number) *
FROM seen
LEFT JOIN marks USING (run_number)
WHERE mark IS NULL OR last_modified_date > mark
ORDER BY
    last_modified_date DESC, extract_timestamp DESC, campaign_id DESC, vehicle_id DESC,
    dealer_id DESC, technician_id DESC, repair_status DESC, qc_pass_flag DESC,
    repair_start_date DESC, repair_end_date DESC, parts_cost DESC, labour_hours DESC
