-- uses: repair_feed_typed
-- The one change that counts for each order and time of change.
SELECT *
FROM repair_feed_typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY repair_order_id, last_modified_date
    ORDER BY
        extract_timestamp DESC, campaign_id DESC, vehicle_id DESC, dealer_id DESC,
        technician_id DESC, repair_status DESC, qc_pass_flag DESC, repair_start_date DESC,
        repair_end_date DESC, parts_cost DESC, labour_hours DESC
)
