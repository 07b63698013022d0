-- uses: enrolment_outcomes vehicle_golden_refresh
SELECT
    current_owner_customer_key AS customer_key,
    count(*) AS open_recalls,
    count(DISTINCT vehicle_id) AS vehicles,
    string_agg(DISTINCT campaign_id, ',' ORDER BY campaign_id) AS campaign_ids,
    min(enrolment_date) AS oldest_enrolment_date,
    DATE '2025-07-01' - oldest_enrolment_date AS days_waiting
FROM enrolment_outcomes
JOIN recall_campaigns USING (campaign_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
WHERE status <> 'EXCLUDED' AND campaign_status = 'ACTIVE' AND NOT is_passed
    AND current_owner_customer_key IS NOT NULL
GROUP BY current_owner_customer_key
