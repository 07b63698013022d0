-- uses: enrolment_outcomes
SELECT
    campaign_id, campaign_status,
    count(*) FILTER (status = 'EXCLUDED') AS excluded,
    count(*) FILTER (status <> 'EXCLUDED') AS enrolled,
    count(*) FILTER (status <> 'EXCLUDED' AND is_visited) AS visited,
    count(*) FILTER (status <> 'EXCLUDED' AND is_passed) AS completed,
    completed / nullif(enrolled, 0) AS completion_rate
FROM recall_campaigns
LEFT JOIN enrolment_outcomes USING (campaign_id)
GROUP BY campaign_id, campaign_status
