-- uses: overloaded_warehouses, fastest_carriers, orders_per_warehouse, carrier_rank_per_port, overflow_days, running_order_totals, carriers_without_rates, cost_per_utilization_tier, orders_per_port, product_warehouse_risk
SELECT 'overloaded_warehouses' AS report, count(*) AS row_count FROM overloaded_warehouses
UNION ALL
SELECT 'fastest_carriers' AS report, count(*) AS row_count FROM fastest_carriers
UNION ALL
SELECT 'orders_per_warehouse' AS report, count(*) AS row_count FROM orders_per_warehouse
UNION ALL
SELECT 'carrier_rank_per_port' AS report, count(*) AS row_count FROM carrier_rank_per_port
UNION ALL
SELECT 'overflow_days' AS report, count(*) AS row_count FROM overflow_days
UNION ALL
SELECT 'running_order_totals' AS report, count(*) AS row_count FROM running_order_totals
UNION ALL
SELECT 'carriers_without_rates' AS report, count(*) AS row_count FROM carriers_without_rates
UNION ALL
SELECT 'cost_per_utilization_tier' AS report, count(*) AS row_count FROM cost_per_utilization_tier
UNION ALL
SELECT 'orders_per_port' AS report, count(*) AS row_count FROM orders_per_port
UNION ALL
SELECT 'product_warehouse_risk' AS report, count(*) AS row_count FROM product_warehouse_risk
