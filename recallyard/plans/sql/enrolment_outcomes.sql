-- uses: enrolment_latest_state repair_latest_state
-- Each enrolment with whether it was visited, whether it passed, and its first passed end.
SELECT
    campaign_id, vehicle_id, status, enrolment_date,
    count(repair_order_id) > 0 AS is_visited,
    count(*) FILTER (repair_status = 'COMPLETED' AND qc_pass_flag) > 0 AS is_passed,
    min(repair_end_date) FILTER (repair_status = 'COMPLETED' AND qc_pass_flag) AS first_end
FROM enrolment_latest_state
LEFT JOIN repair_latest_state USING (campaign_id, vehicle_id)
GROUP BY campaign_id, vehicle_id, status, enrolment_date
