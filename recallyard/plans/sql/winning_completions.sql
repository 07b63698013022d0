-- uses: repair_completion_rows
SELECT DISTINCT ON (campaign_key, vehicle_golden_key) *
FROM repair_completion_rows
ORDER BY repair_completion_date DESC, appointment_key DESC
