-- uses: checked_records
SELECT
    stg_id, 1::BIGINT AS batch_id, dealer_id, dealer_name, dealer_type, region_code, country_code,
    parent_dealer_id, address_line_1, city, postal_code, phone, email, load_day AS load_date,
    is_valid, findings AS validation_errors, source_file, TIMESTAMP '2025-07-01' AS loaded_at
FROM checked_records
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY dealer_id, load_day
    ORDER BY
        source_file DESC, dealer_name DESC, dealer_type DESC, region_code DESC, country_code DESC,
        parent_dealer_id DESC, address_line_1 DESC, address_line_2 DESC, city DESC,
        postal_code DESC, phone DESC, email DESC
)
