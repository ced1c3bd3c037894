-- uses: enriched_orders, warehouse_health
SELECT e.order_id, e.product_id, e.plant_code, h.report_date, h.daily_order_count, h.utilization_pct,
       e.unit_storage_cost,
       CAST(rank() OVER (PARTITION BY e.product_id ORDER BY h.utilization_pct DESC NULLS LAST) AS INTEGER)
           AS risk_rank
FROM enriched_orders e JOIN warehouse_health h ON e.plant_code = h.plant_id
