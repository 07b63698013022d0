-- uses: stored_enrolments winning_completions
SELECT e.*
FROM stored_enrolments e
ANTI JOIN winning_completions USING (campaign_key, vehicle_golden_key)
UNION ALL BY NAME
SELECT campaign_vehicle_key, customer_key, enrolment_date, source_system, loaded_at, c.*
FROM stored_enrolments
JOIN winning_completions c USING (campaign_key, vehicle_golden_key)
