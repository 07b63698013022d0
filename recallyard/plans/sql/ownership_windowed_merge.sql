-- given: vehicle_ownership = ownership_actions
-- given: ownership_extract = intervals_in_window
-- uses: ownership_merge
SELECT m.*, coalesce(s.merge_action, 'INSERTED') AS merge_action
FROM ownership_merge m
LEFT JOIN vehicle_ownership s USING (ownership_key)
