-- uses: enrolment_outcomes
WITH durations AS (
    SELECT
        campaign_id,
        coalesce(first_end <= DATE '2025-07-01', false) AS is_repaired,
        greatest(if(is_repaired, first_end, DATE '2025-07-01') - enrolment_date, 0) AS days
    FROM enrolment_outcomes
    WHERE status <> 'EXCLUDED' AND enrolment_date <= DATE '2025-07-01'
),
steps AS (
    SELECT
        campaign_id, days_elapsed,
        count(*) AS at_risk,
        count(*) FILTER (is_repaired AND days = days_elapsed) AS repaired
    FROM (SELECT DISTINCT campaign_id, days AS days_elapsed FROM durations WHERE is_repaired)
    JOIN durations USING (campaign_id)
    WHERE days >= days_elapsed
    GROUP BY campaign_id, days_elapsed
)
SELECT
    *,
    product(1 - repaired / at_risk) OVER (PARTITION BY campaign_id ORDER BY days_elapsed)
        AS unrepaired_share
FROM steps
