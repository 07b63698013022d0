-- uses: dealer_walks current_dealers
-- The last known dealer on each walk, and where on the path its parent has been met before.
SELECT w.*, d.parent_dealer_id AS beyond, list_position(w.path, d.parent_dealer_id) AS loops_to
FROM dealer_walks w
JOIN current_dealers d ON d.dealer_id = w.reached
QUALIFY w.hops = max(w.hops) OVER (PARTITION BY w.dealer_id)
