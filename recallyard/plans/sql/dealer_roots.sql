-- uses: dealer_walk_ends
SELECT
    dealer_id,
    CASE WHEN loops_to IS NULL THEN reached END AS root_dealer_id,
    CASE WHEN loops_to IS NULL THEN hops END AS depth,
    CASE
        WHEN beyond IS NULL THEN 'ROOTED'
        WHEN loops_to IS NULL THEN 'DANGLING'
        ELSE 'CYCLIC'
    END AS chain_state
FROM dealer_walk_ends
