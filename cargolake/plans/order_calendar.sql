-- uses: enriched_orders
SELECT DISTINCT order_date FROM enriched_orders ORDER BY order_date ASC NULLS FIRST LIMIT 20
