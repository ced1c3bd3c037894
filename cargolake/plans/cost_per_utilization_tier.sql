-- uses: warehouse_health
SELECT CASE WHEN utilization_pct < 50 THEN 'LOW' WHEN utilization_pct < 80 THEN 'MEDIUM' ELSE 'HIGH' END
           AS utilization_tier,
       avg(unit_storage_cost) AS avg_cost
FROM warehouse_health
GROUP BY 1
