-- uses: dealer_walks current_dealers completed_orders
SELECT
    w.reached AS dealer_id,
    count(DISTINCT w.dealer_id) AS network_dealers,
    count(o.repair_order_id) FILTER (w.hops = 0) AS own_repairs,
    count(o.repair_order_id) AS network_repairs,
    count(DISTINCT o.vehicle_id) AS network_vehicles,
    coalesce(sum(o.parts_cost), 0) AS network_parts_cost
FROM dealer_walks w
LEFT JOIN completed_orders o ON o.dealer_id = w.dealer_id
WHERE w.reached IN (SELECT dealer_id FROM current_dealers)
GROUP BY w.reached
