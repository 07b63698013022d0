-- given: vehicle_ownership = ownership_merge
-- given: prior_enrolments = enrolment_fact_load
-- given: prior_enrolments = enrolments_with_eligible
-- uses: recall_lineage_report
SELECT * FROM recall_lineage_report
