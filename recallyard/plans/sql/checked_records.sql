-- uses: dealer_files_scan
-- The records of new dealer files, with their validity and findings.
SELECT
    *,
    CASE WHEN load_date SIMILAR TO '\d{4}-\d\d-\d\d' AND load_date >= '0001'
        THEN TRY_CAST(load_date AS DATE) END AS load_day,
    coalesce(regexp_matches(dealer_id, '[^\pZ\x09-\x0d\x85]'), false)
        AND load_day IS NOT NULL AS is_valid,
    '[' || concat_ws(
        ',',
        CASE WHEN dealer_id IS NULL THEN '"DEALER_ID is null"' END,
        CASE WHEN dealer_name = '' THEN '"DEALER_NAME is empty"' END,
        CASE WHEN region_code IS NULL THEN '"REGION_CODE missing"' END,
        CASE WHEN load_day IS NULL THEN '"LOAD_DATE unreadable"' END
    ) || ']' AS findings,
    count(*) OVER (ORDER BY load_date NULLS FIRST, dealer_id NULLS FIRST) AS stg_id
FROM dealer_files_scan
WHERE is_new
