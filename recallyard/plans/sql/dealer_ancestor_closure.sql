-- uses: dealer_walks
SELECT dealer_id, reached AS ancestor_id, hops AS depth FROM dealer_walks WHERE hops > 0
