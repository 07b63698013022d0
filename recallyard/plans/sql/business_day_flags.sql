SELECT
    campaign_vehicle_key,
    enrolment_date,
    isodow(enrolment_date) <= 5 AS enrolled_on_business_day,
    repair_completion_date,
    isodow(repair_completion_date) <= 5 AS completed_on_business_day
FROM prior_enrolments
