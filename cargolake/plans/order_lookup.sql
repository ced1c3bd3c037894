-- uses: order_routing_priority, fact_orders
SELECT * FROM order_routing_priority
WHERE order_id IN (SELECT min(order_id) FROM fact_orders UNION SELECT max(order_id) FROM fact_orders UNION SELECT 1)
