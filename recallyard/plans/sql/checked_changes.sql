-- Every raw repair change, with its readable dates and times and the list of its bad columns.
SELECT
    *,
    CASE WHEN repair_start_date SIMILAR TO '\d{4}-\d\d-\d\d' AND repair_start_date >= '0001'
        THEN TRY_CAST(repair_start_date AS DATE) END AS started,
    CASE WHEN repair_end_date SIMILAR TO '\d{4}-\d\d-\d\d' AND repair_end_date >= '0001'
        THEN TRY_CAST(repair_end_date AS DATE) END AS ended,
    CASE WHEN last_modified_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND last_modified_date >= '0001'
        THEN TRY_CAST(last_modified_date AS TIMESTAMP) END AS modified,
    CASE WHEN extract_timestamp SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND extract_timestamp >= '0001'
        THEN TRY_CAST(extract_timestamp AS TIMESTAMP) END AS delivered,
    concat_ws(
        ',',
        CASE WHEN repair_order_id IS NULL THEN 'repair_order_id' END,
        CASE WHEN started IS NULL THEN 'repair_start_date' END,
        CASE WHEN ended IS NULL AND repair_end_date IS NOT NULL THEN 'repair_end_date' END,
        CASE WHEN parts_cost NOT SIMILAR TO '-?\d{1,12}(\.\d{1,9})?' THEN 'parts_cost' END,
        CASE WHEN labour_hours NOT SIMILAR TO '-?\d{1,12}(\.\d{1,9})?' THEN 'labour_hours' END,
        CASE WHEN modified IS NULL THEN 'last_modified_date' END,
        CASE WHEN delivered IS NULL AND extract_timestamp IS NOT NULL THEN 'extract_timestamp' END
    ) AS bad_columns
FROM repair_feed
