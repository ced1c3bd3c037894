-- uses: enriched_orders
SELECT order_date, plant_code, count(order_id) AS count
FROM enriched_orders
WHERE plant_code = 'PLX007'
GROUP BY order_date, plant_code
ORDER BY order_date ASC NULLS FIRST
