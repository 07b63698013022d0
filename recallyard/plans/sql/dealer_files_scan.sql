SELECT
    * EXCLUDE (digits),
    CASE WHEN digits >= '0001'
        THEN TRY_CAST(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE)
    END AS file_date,
    coalesce(file_date > DATE '2020-01-01', false) AS is_new
FROM (
    SELECT *, regexp_extract(string_split(source_file, '/')[-1], '\d{8}') AS digits
    FROM dealer_feed
)
