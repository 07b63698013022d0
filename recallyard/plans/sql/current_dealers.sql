-- uses: dealer_dimension_load
SELECT * FROM dealer_dimension_load WHERE is_current
