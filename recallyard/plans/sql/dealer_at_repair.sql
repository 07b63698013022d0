-- uses: dealer_dimension_load current_dealers repair_latest_state
SELECT
    o.repair_order_id, o.dealer_id, o.repair_start_date,
    v.dealer_key, v.region_code, v.parent_dealer_id,
    c.dealer_key AS current_dealer_key,
    CASE WHEN v.dealer_key IS NOT NULL THEN
        v.region_code IS DISTINCT FROM c.region_code
        OR v.parent_dealer_id IS DISTINCT FROM c.parent_dealer_id
    END AS reassigned
FROM repair_latest_state o
JOIN current_dealers c ON c.dealer_id = o.dealer_id
LEFT JOIN dealer_dimension_load v
    ON v.dealer_id = o.dealer_id
    AND v.effective_from <= o.repair_start_date
    AND coalesce(v.effective_to, DATE 'infinity') > o.repair_start_date
