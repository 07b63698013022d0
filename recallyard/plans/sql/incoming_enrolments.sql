-- uses: enrolment_latest_state vehicle_golden_refresh
SELECT
    campaign_key, vehicle_golden_key, current_owner_customer_key AS customer_key, enrolment_date,
    status
FROM enrolment_latest_state
JOIN recall_campaigns USING (campaign_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
WHERE extract_date > DATE '2024-01-01'
