-- uses: repair_latest_state
SELECT * FROM repair_latest_state WHERE repair_status = 'COMPLETED'
