-- uses: current_dealers
-- Every step of the walk up from each current dealer, until it ends or would repeat an id.
WITH RECURSIVE walk AS (
    SELECT dealer_id, dealer_id AS reached, 0::BIGINT AS hops, [dealer_id] AS path
    FROM current_dealers
    UNION ALL
    SELECT w.dealer_id, d.parent_dealer_id, w.hops + 1, list_append(w.path, d.parent_dealer_id)
    FROM walk w
    JOIN current_dealers d ON d.dealer_id = w.reached
    WHERE d.parent_dealer_id IS NOT NULL AND NOT list_contains(w.path, d.parent_dealer_id)
)
SELECT * FROM walk
