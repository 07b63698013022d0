-- uses: dealer_dimension_load
WITH compared AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 THEN concat_ws(
        ',',
        if(dealer_name IS DISTINCT FROM lag(dealer_name) OVER w, 'dealer_name', NULL),
        if(dealer_type IS DISTINCT FROM lag(dealer_type) OVER w, 'dealer_type', NULL),
        if(region_code IS DISTINCT FROM lag(region_code) OVER w, 'region_code', NULL),
        if(country_code IS DISTINCT FROM lag(country_code) OVER w, 'country_code', NULL),
        if(parent_dealer_id IS DISTINCT FROM lag(parent_dealer_id) OVER w, 'parent_dealer_id', NULL)
    ) END AS changed
    FROM dealer_dimension_load
    WINDOW w AS (PARTITION BY dealer_id ORDER BY effective_from)
),
runs AS (
    SELECT *, count(nullif(changed, '')) OVER (PARTITION BY dealer_id ORDER BY effective_from) run
    FROM compared
)
SELECT
    dealer_id,
    min(runs.effective_from) AS effective_from,
    last(effective_to ORDER BY runs.effective_from) AS effective_to,
    bool_or(is_current) AS is_current,
    dealer_name, dealer_type, region_code, country_code, parent_dealer_id,
    count(*) AS versions,
    first(changed ORDER BY runs.effective_from) AS changed_columns
FROM runs
GROUP BY dealer_id, run, dealer_name, dealer_type, region_code, country_code, parent_dealer_id
