-- Every raw enrolment export, with its readable dates and whether it is usable.
SELECT
    *,
    CASE WHEN enrolment_date SIMILAR TO '\d{4}-\d\d-\d\d' AND enrolment_date >= '0001'
        THEN TRY_CAST(enrolment_date AS DATE) END AS enrolled,
    CASE WHEN extract_date SIMILAR TO '\d{4}-\d\d-\d\d' AND extract_date >= '0001'
        THEN TRY_CAST(extract_date AS DATE) END AS exported,
    vehicle_id IS NOT NULL AND campaign_id IS NOT NULL
        AND enrolled IS NOT NULL AND exported IS NOT NULL AS usable
FROM enrolment_feed
