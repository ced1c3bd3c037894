-- uses: warehouse_health
SELECT plant_id, utilization_pct FROM warehouse_health
