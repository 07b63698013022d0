-- uses: checked_exports repair_feed_typed
SELECT DISTINCT
    campaign_id, vehicle_id, enrolled AS enrolment_date, repair_order_id, repair_end_date,
    repair_end_date - enrolled AS days_after_enrolment
FROM checked_exports
JOIN repair_feed_typed USING (campaign_id, vehicle_id)
WHERE enrolment_status IS DISTINCT FROM 'EXCLUDED' AND repair_status = 'COMPLETED' AND qc_pass_flag
    AND days_after_enrolment BETWEEN 0 AND 90
