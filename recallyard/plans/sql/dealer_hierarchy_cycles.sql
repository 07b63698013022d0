-- uses: dealer_walk_ends current_dealers
SELECT
    dealer_id,
    parent_dealer_id,
    list_min(path[loops_to:]) AS cycle_id,
    len(path[loops_to:]) AS cycle_length,
    (loops_to - 1)::BIGINT AS hops_to_cycle
FROM dealer_walk_ends
JOIN current_dealers USING (dealer_id)
WHERE loops_to IS NOT NULL
