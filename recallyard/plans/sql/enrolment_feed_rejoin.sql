-- uses: checked_exports vehicle_golden_refresh
SELECT
    campaign_key, vehicle_golden_key, n.exported AS new_extract_date,
    coalesce(h.enrolment_status, 'PENDING') AS status, h.enrolment_date, h.extract_date
FROM checked_exports n
JOIN recall_campaigns USING (campaign_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
JOIN enrolment_feed h USING (campaign_id, vehicle_id)
WHERE n.exported > DATE '2024-01-01'
