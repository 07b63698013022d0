WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2018-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) months(month)
),
counted AS (
    SELECT DISTINCT ON (month_end, vehicle_id) *
    FROM month_ends
    JOIN vehicle_ownership
        ON ownership_start_date <= month_end
        AND coalesce(ownership_end_date, DATE 'infinity') > month_end
    ORDER BY ownership_start_date DESC, ownership_key DESC
)
SELECT
    month_end, registration_country, owner_type,
    count(*) AS vehicles,
    count(*) FILTER (last_day(ownership_start_date) = month_end) AS newly_owned
FROM counted
GROUP BY month_end, registration_country, owner_type
