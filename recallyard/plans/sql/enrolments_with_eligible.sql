-- uses: stored_enrolments enrol_eligible_vehicles
SELECT * FROM stored_enrolments UNION ALL SELECT * FROM enrol_eligible_vehicles
