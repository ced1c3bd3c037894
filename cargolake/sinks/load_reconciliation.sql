-- uses: fact_orders
SELECT count(DISTINCT order_id) AS fact_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id = (SELECT max(order_id) FROM fact_orders)) > 0 AS order_present
FROM fact_orders
