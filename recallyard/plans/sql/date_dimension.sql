WITH span AS (
    SELECT
        make_date(year(min(enrolment_date)), 1, 1) AS first_day,
        make_date(year(max(enrolment_date)), 12, 31) AS last_day
    FROM prior_enrolments
),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_key,
    d AS full_date,
    dayname(d) AS day_of_week,
    isodow(d) <= 5 AND strftime(d, '%m-%d') NOT IN ('01-01', '05-01', '12-25', '12-26')
        AS is_business_day,
    year(d + INTERVAL 9 MONTH) AS fiscal_year,
    quarter(d + INTERVAL 9 MONTH) AS fiscal_quarter,
    month(d + INTERVAL 9 MONTH) AS fiscal_month,
    monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS year_month
FROM days
