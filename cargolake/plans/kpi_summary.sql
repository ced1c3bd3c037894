-- uses: warehouse_health, carrier_performance, fact_orders
SELECT
    (SELECT count(DISTINCT plant_id) FROM warehouse_health WHERE utilization_pct > 90) AS warehouses_above_90,
    (SELECT carrier_id FROM carrier_performance
     ORDER BY avg_transit_days ASC NULLS LAST, carrier_id ASC NULLS LAST LIMIT 1) AS fastest_carrier,
    (SELECT count(*) FROM fact_orders WHERE estimated_transit_days > 7) AS at_risk_orders
