-- The repair feed, and the open dealer rejects as further rows of it with tidied ids.
WITH decoded AS (
    SELECT
        reject_id,
        try(decode(raw_row_data)::JSON) AS parsed,
        if(json_type(parsed) = 'OBJECT', parsed, NULL) AS payload,
        payload ->> 'repair_order_id' AS repair_order_id,
        payload ->> 'campaign_id' AS campaign_id,
        payload ->> 'vehicle_id' AS vehicle_id,
        payload ->> 'dealer_id' AS dealer_id,
        payload ->> 'technician_id' AS technician_id,
        payload ->> 'repair_status' AS repair_status,
        payload ->> 'qc_pass_flag' AS qc_pass_flag,
        payload ->> 'repair_start_date' AS repair_start_date,
        payload ->> 'repair_end_date' AS repair_end_date,
        payload ->> 'parts_cost' AS parts_cost,
        payload ->> 'labour_hours' AS labour_hours,
        payload ->> 'last_modified_date' AS last_modified_date,
        payload ->> 'extract_timestamp' AS extract_timestamp
    FROM dealer_quarantine
    WHERE reprocessed_flag IS NOT TRUE AND rejected_at >= TIMESTAMPTZ '2025-01-03 00:00:00+00'
)
SELECT
    * EXCLUDE (parsed, payload, campaign_id, vehicle_id, dealer_id),
    translate(
        trim(COLUMNS(['campaign_id', 'vehicle_id', 'dealer_id']), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
FROM decoded
UNION ALL BY NAME
SELECT * FROM repair_feed
