WITH checked (table_name, column_name, keys) AS (
    SELECT 'vehicle_master', 'vehicle_id', list(vehicle_id) FROM vehicle_master
    UNION ALL
    SELECT 'vehicle_master', 'vehicle_key', list(vehicle_key::VARCHAR) FROM vehicle_master
    UNION ALL
    SELECT 'vehicle_ownership', 'ownership_key', list(ownership_key::VARCHAR) FROM vehicle_ownership
    UNION ALL
    SELECT 'prior_enrolments', 'campaign_vehicle_key', list(campaign_vehicle_key::VARCHAR)
    FROM prior_enrolments
    UNION ALL
    SELECT 'dealer_feed', 'dealer_id', list(dealer_id) FROM dealer_feed
    UNION ALL
    SELECT 'repair_feed', 'repair_order_id', list(repair_order_id) FROM repair_feed
),
counted AS (SELECT *, coalesce(map_values(list_histogram(keys)), []) AS copies FROM checked)
SELECT
    table_name, column_name,
    coalesce(len(keys), 0) AS row_count,
    coalesce(len(keys) - list_count(keys), 0) AS null_count,
    len(copies) AS distinct_count,
    len(list_filter(copies, lambda n: n > 1)) AS repeated_values,
    row_count = distinct_count AS passed
FROM counted
