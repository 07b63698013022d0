-- uses: repair_latest_state
WITH days AS (
    SELECT
        campaign_id,
        unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
            AS backlog_date
    FROM recall_campaigns
),
live AS (
    SELECT * FROM repair_latest_state
    WHERE repair_status IS DISTINCT FROM 'CANCELLED'
        AND (repair_end_date < repair_start_date) IS NOT TRUE
)
SELECT
    campaign_id, backlog_date,
    count(*) FILTER (repair_start_date = backlog_date) AS started,
    count(*) FILTER (repair_end_date = backlog_date) AS finished,
    count(*) FILTER (
        repair_start_date <= backlog_date AND coalesce(repair_end_date > backlog_date, true)
    ) AS backlog
FROM days
LEFT JOIN live USING (campaign_id)
GROUP BY campaign_id, backlog_date
