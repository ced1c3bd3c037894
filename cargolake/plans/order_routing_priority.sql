-- uses: enriched_orders, warehouse_health, fact_orders
SELECT order_id, utilization_pct, estimated_transit_days, risk_score, risk_rank
FROM (
    SELECT *, CAST(dense_rank() OVER (ORDER BY risk_score DESC NULLS LAST) AS INTEGER) AS risk_rank
    FROM (
        SELECT e.order_id, h.utilization_pct, e.tpt_day_cnt AS estimated_transit_days,
               CAST(round(CAST(CAST(h.utilization_pct * CAST(0.6 AS DOUBLE) + e.tpt_day_cnt * CAST(0.4 AS DOUBLE)
                                    AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS risk_score
        FROM enriched_orders e LEFT JOIN warehouse_health h ON e.plant_code = h.plant_id
    )
)
WHERE order_id IN (SELECT order_id FROM fact_orders)
