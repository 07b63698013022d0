-- uses: enrolment_completion_sync vehicle_golden_refresh repair_fact_load dealer_dimension_load
SELECT
    campaign_key, campaign_code, campaign_description, recall_type, vehicle_golden_key, vehicle_id,
    make, model, model_year, status AS enrolment_status, enrolment_date, appointment_key,
    days_to_repair, dealer_key, dealer_id, dealer_name, region_code, country_code,
    if(parent_dealer_id <> dealer_id, 1::BIGINT, NULL) AS dealer_hierarchy_depth,
    nullif(parent_dealer_id, dealer_id) AS root_dealer_id
FROM enrolment_completion_sync
JOIN recall_campaigns USING (campaign_key)
JOIN vehicle_golden_refresh USING (vehicle_golden_key)
LEFT JOIN repair_fact_load USING (campaign_key, vehicle_golden_key)
LEFT JOIN dealer_dimension_load USING (dealer_key)
WHERE campaign_status = 'ACTIVE'
