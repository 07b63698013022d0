-- uses: checked_changes checked_records repair_latest_state dealer_staging_load current_dealers
-- uses: vehicle_golden_refresh
WITH decoded AS (
    SELECT
        reject_id, source_table,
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
        payload ->> 'extract_timestamp' AS extract_timestamp,
        payload ->> 'load_date' AS load_date
    FROM reject_log
    WHERE reprocessed_flag IS NOT TRUE AND source_table IN ('repair_feed', 'dealer_feed')
),
refused AS (
    SELECT * EXCLUDE (parsed, payload), payload IS NULL AS unreadable FROM decoded
    UNION ALL BY NAME
    SELECT 'repair_feed' AS source_table, * EXCLUDE (started, ended, modified, delivered)
    FROM checked_changes WHERE bad_columns != ''
    UNION ALL BY NAME
    SELECT 'dealer_feed' AS source_table, dealer_id, load_date
    FROM checked_records WHERE NOT is_valid
),
corrected AS (
    SELECT
        reject_id, source_table, unreadable, repair_order_id, last_modified_date, extract_timestamp,
        translate(
            trim(COLUMNS(['campaign_id', 'vehicle_id', 'dealer_id']), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ),
        regexp_replace(
            COLUMNS(['repair_start_date', 'repair_end_date', 'load_date']),
            '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1'
        ),
        replace(COLUMNS(['parts_cost', 'labour_hours']), ',', '.')
    FROM refused
),
typed AS (
    SELECT
        *,
        list_transform([repair_start_date, repair_end_date, load_date], lambda text: CASE
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001' THEN TRY_CAST(text AS DATE)
        END) AS dates,
        list_transform([last_modified_date, extract_timestamp], lambda text: CASE
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND text >= '0001'
            THEN TRY_CAST(text AS TIMESTAMP)
        END) AS times,
        source_table = 'repair_feed' AS is_change
    FROM corrected
)
SELECT
    reject_id AS stored_reject_id,
    source_table,
    if(is_change, repair_order_id, dealer_id) AS record_id,
    if(is_change, dates[1], dates[3]) AS record_date,
    outcome,
    outcome IN ('SUPERSEDED', 'RECOVERED') AS reprocessed_flag
FROM (
    SELECT *, CASE
        WHEN unreadable THEN 'UNREADABLE'
        WHEN NOT is_change THEN CASE
            WHEN dates[3] IS NULL OR regexp_matches(dealer_id, '[^\pZ\x09-\x0d\x85]') IS NOT TRUE
                THEN 'INVALID'
            WHEN EXISTS (
                FROM dealer_staging_load s
                WHERE s.dealer_id = t.dealer_id AND s.load_date = t.dates[3]
            ) THEN 'SUPERSEDED'
            ELSE 'RECOVERED'
        END
        WHEN repair_order_id IS NULL OR dates[1] IS NULL OR times[1] IS NULL
            OR (dates[2] IS NULL AND repair_end_date IS NOT NULL)
            OR (times[2] IS NULL AND extract_timestamp IS NOT NULL)
            OR parts_cost NOT SIMILAR TO '-?\d{1,12}(\.\d{1,9})?'
            OR labour_hours NOT SIMILAR TO '-?\d{1,12}(\.\d{1,9})?' THEN 'INVALID'
        WHEN EXISTS (
            FROM repair_latest_state s
            WHERE s.repair_order_id = t.repair_order_id AND s.last_modified_date >= t.times[1]
        ) THEN 'SUPERSEDED'
        WHEN campaign_id IN (SELECT campaign_id FROM recall_campaigns)
            AND dealer_id IN (SELECT dealer_id FROM current_dealers)
            AND vehicle_id IN (SELECT vehicle_id FROM vehicle_golden_refresh) THEN 'RECOVERED'
        ELSE 'UNRESOLVED'
    END AS outcome
    FROM typed t
)
