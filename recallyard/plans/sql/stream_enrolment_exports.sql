-- uses: enrolment_fact_load
SELECT * EXCLUDE (campaign_vehicle_key) FROM enrolment_fact_load
