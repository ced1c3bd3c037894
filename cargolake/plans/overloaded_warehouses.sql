-- uses: warehouse_health
SELECT * FROM warehouse_health WHERE utilization_pct > 90
