-- uses: dim_warehouses, dim_products, dim_carriers, plant_product_bridge, fact_orders, warehouse_health, carrier_performance, order_routing_priority
SELECT 'bridge_products_per_plant' AS child_table, 'plant_id' AS child_column,
       CAST(plant_id AS VARCHAR) AS key_value, count(*) AS rows
FROM plant_product_bridge
WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL)
GROUP BY plant_id
UNION ALL
SELECT 'bridge_products_per_plant', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM plant_product_bridge
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'fact_orders', 'plant_id', CAST(plant_id AS VARCHAR), count(*)
FROM fact_orders
WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL)
GROUP BY plant_id
UNION ALL
SELECT 'fact_orders', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM fact_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'fact_orders', 'carrier_id', CAST(carrier_id AS VARCHAR), count(*)
FROM fact_orders
WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM dim_carriers WHERE carrier_id IS NOT NULL)
GROUP BY carrier_id
UNION ALL
SELECT 'warehouse_health', 'plant_id', CAST(plant_id AS VARCHAR), count(*)
FROM warehouse_health
WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL)
GROUP BY plant_id
UNION ALL
SELECT 'carrier_performance', 'carrier_id', CAST(carrier_id AS VARCHAR), count(*)
FROM carrier_performance
WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM dim_carriers WHERE carrier_id IS NOT NULL)
GROUP BY carrier_id
UNION ALL
SELECT 'order_routing_priority', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM order_routing_priority
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
