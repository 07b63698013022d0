-- uses: enrolment_outcomes
WITH counted AS (
    SELECT
        campaign_id,
        date_trunc('month', enrolment_date) AS enrolled_in,
        date_trunc('month', if(first_end < enrolment_date, enrolment_date, first_end)) AS done_in
    FROM enrolment_outcomes
    SEMI JOIN recall_campaigns USING (campaign_id)
    WHERE status <> 'EXCLUDED'
),
months AS (
    SELECT campaign_id, unnest(generate_series(
        min(enrolled_in), greatest(max(enrolled_in), max(done_in)), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM counted
    GROUP BY campaign_id
)
SELECT
    campaign_id, month_start,
    count(*) FILTER (enrolled_in = month_start) AS enrolled,
    count(*) FILTER (done_in = month_start) AS completed,
    count(*) FILTER (enrolled_in <= month_start) AS total_enrolled,
    count(*) FILTER (done_in <= month_start) AS total_completed,
    total_completed / total_enrolled AS completion_rate
FROM months
JOIN counted USING (campaign_id)
GROUP BY campaign_id, month_start
