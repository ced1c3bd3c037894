-- uses: enriched_orders
SELECT plant_code, count(order_id) AS total_orders FROM enriched_orders GROUP BY plant_code
