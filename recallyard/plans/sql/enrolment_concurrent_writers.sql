-- uses: enrolment_fact_load winning_completions
SELECT e.*
FROM enrolment_fact_load e
ANTI JOIN winning_completions USING (campaign_key, vehicle_golden_key)
UNION ALL BY NAME
SELECT campaign_vehicle_key, customer_key, enrolment_date, source_system, loaded_at, c.*
FROM enrolment_fact_load
JOIN winning_completions c USING (campaign_key, vehicle_golden_key)
