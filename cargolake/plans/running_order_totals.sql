-- uses: enriched_orders
SELECT order_id, plant_code, order_date,
       count(*) OVER w AS running_order_count,
       CAST(sum(order_id) OVER w AS DECIMAL(38, 0)) AS running_order_id_sum
FROM enriched_orders
WINDOW w AS (PARTITION BY plant_code ORDER BY order_date ASC NULLS FIRST, order_id ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
