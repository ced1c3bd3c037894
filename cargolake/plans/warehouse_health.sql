-- uses: enriched_orders
SELECT plant_code AS plant_id, DATE '2026-07-01' AS report_date, count(order_id) AS daily_order_count,
       CAST(round(CAST(CAST(CAST(count(order_id) AS DOUBLE) / nullif(min(daily_capacity), 0) * 100 AS VARCHAR)
                       AS DECIMAL(38, 18)), 2) AS DOUBLE) AS utilization_pct,
       min(unit_storage_cost) AS unit_storage_cost
FROM enriched_orders
GROUP BY plant_code
