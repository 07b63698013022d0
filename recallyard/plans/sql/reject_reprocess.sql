WITH decoded AS (
    SELECT
        *,
        try(decode(raw_row_data)::JSON) AS parsed,
        if(json_type(parsed) = 'OBJECT', parsed, NULL) AS payload,
        payload ->> 'vehicle_id' AS vehicle_id,
        payload ->> 'campaign_id' AS campaign_id,
        payload ->> 'enrolment_date' AS enrolled
    FROM reject_log
    WHERE source_table = 'enrolment_feed' AND reprocessed_flag IS NOT TRUE
),
tidied AS (
    SELECT
        reject_id, payload, reprocessed_flag, reprocessed_at,
        translate(
            trim(COLUMNS(['vehicle_id', 'campaign_id']), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ),
        CASE WHEN enrolled SIMILAR TO '\d{4}-\d\d-\d\d' AND enrolled >= '0001'
        THEN TRY_CAST(enrolled AS DATE) END AS enrolment_date
    FROM decoded
),
judged AS (
    SELECT *, CASE
        WHEN payload IS NULL THEN 'UNREADABLE'
        WHEN NOT EXISTS (FROM vehicle_master m WHERE m.vehicle_id = t.vehicle_id)
            THEN 'UNKNOWN_VEHICLE'
        WHEN NOT EXISTS (FROM recall_campaigns c WHERE c.campaign_id = t.campaign_id)
            THEN 'UNKNOWN_CAMPAIGN'
        WHEN enrolment_date IS NULL THEN 'BAD_DATE'
        ELSE 'RECOVERED'
    END AS outcome
    FROM tidied t
)
SELECT
    reject_id, vehicle_id, campaign_id, enrolment_date, outcome,
    if(outcome = 'RECOVERED', true, reprocessed_flag) AS reprocessed_flag,
    if(outcome = 'RECOVERED', TIMESTAMP '2025-07-01', reprocessed_at AT TIME ZONE 'UTC')
        AS reprocessed_at
FROM judged
