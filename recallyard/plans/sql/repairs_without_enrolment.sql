-- uses: completed_orders enrolment_latest_state
SELECT
    repair_order_id, campaign_id, vehicle_id, dealer_id, repair_start_date, parts_cost,
    enrolment_date,
    CASE
        WHEN status IS NULL THEN 'NOT_ENROLLED'
        WHEN status = 'EXCLUDED' THEN 'EXCLUDED'
        WHEN repair_start_date < enrolment_date THEN 'BEFORE_ENROLMENT'
    END AS finding
FROM completed_orders
LEFT JOIN enrolment_latest_state USING (campaign_id, vehicle_id)
WHERE finding IS NOT NULL
