-- uses: enriched_orders
SELECT destination_port, count(order_id) AS total_orders FROM enriched_orders GROUP BY destination_port
