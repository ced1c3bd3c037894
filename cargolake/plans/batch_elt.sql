-- uses: enriched_orders, dim_warehouses, dim_products, dim_carriers, plant_product_bridge, fact_orders, warehouse_health, carrier_performance, order_routing_priority
SELECT 'enriched_orders' AS table_name, count(*) AS row_count FROM enriched_orders
UNION ALL
SELECT 'dim_warehouses' AS table_name, count(*) AS row_count FROM dim_warehouses
UNION ALL
SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'dim_carriers' AS table_name, count(*) AS row_count FROM dim_carriers
UNION ALL
SELECT 'bridge_products_per_plant' AS table_name, count(*) AS row_count FROM plant_product_bridge
UNION ALL
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
UNION ALL
SELECT 'warehouse_health' AS table_name, count(*) AS row_count FROM warehouse_health
UNION ALL
SELECT 'carrier_performance' AS table_name, count(*) AS row_count FROM carrier_performance
UNION ALL
SELECT 'order_routing_priority' AS table_name, count(*) AS row_count FROM order_routing_priority
