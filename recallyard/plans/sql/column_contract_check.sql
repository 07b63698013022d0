WITH rules (table_name, column_name, max_length) AS (
    VALUES
        ('dealer_feed', 'dealer_id', NULL),
        ('dealer_feed', 'load_date', NULL),
        ('ownership_extract', 'vehicle_id', NULL),
        ('ownership_extract', 'ownership_start_date', NULL),
        ('repair_feed', 'repair_start_date', NULL),
        ('dealer_feed', 'dealer_id', 50),
        ('dealer_feed', 'dealer_name', 200),
        ('dealer_feed', 'dealer_type', 50),
        ('dealer_feed', 'region_code', 20),
        ('dealer_feed', 'country_code', 5),
        ('dealer_feed', 'parent_dealer_id', 50),
        ('dealer_feed', 'address_line_1', 200),
        ('dealer_feed', 'city', 100),
        ('dealer_feed', 'postal_code', 20),
        ('dealer_feed', 'phone', 30),
        ('dealer_feed', 'email', 200),
        ('ownership_extract', 'vehicle_id', 50),
        ('ownership_extract', 'owner_type', 20),
        ('ownership_extract', 'transfer_reason', 100),
        ('ownership_extract', 'registration_number', 20),
        ('ownership_extract', 'registration_country', 5),
        ('repair_feed', 'repair_status', 50),
        ('repair_feed', 'technician_id', 50)
),
records (table_name, record) AS (
    SELECT 'dealer_feed', to_json(dealer_feed) FROM dealer_feed
    UNION ALL SELECT 'ownership_extract', to_json(ownership_extract) FROM ownership_extract
    UNION ALL SELECT 'repair_feed', to_json(repair_feed) FROM repair_feed
)
SELECT
    table_name, column_name,
    if(max_length IS NULL, 'NOT_NULL', 'MAX_LENGTH') AS rule_name,
    count(record) AS rows_checked,
    count(record) FILTER (if(
        max_length IS NULL,
        (record ->> column_name) IS NULL,
        length(record ->> column_name) > max_length
    )) AS violations,
    violations = 0 AS passed
FROM rules
LEFT JOIN records USING (table_name)
GROUP BY table_name, column_name, max_length
