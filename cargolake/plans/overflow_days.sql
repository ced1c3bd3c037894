-- uses: enriched_orders
SELECT plant_code, order_date, count(*) AS count
FROM enriched_orders
GROUP BY plant_code, order_date
HAVING count(*) > 3
