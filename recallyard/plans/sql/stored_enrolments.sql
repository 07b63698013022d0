SELECT * REPLACE (
    loaded_at AT TIME ZONE 'UTC' AS loaded_at,
    last_modified_at AT TIME ZONE 'UTC' AS last_modified_at
)
FROM prior_enrolments
