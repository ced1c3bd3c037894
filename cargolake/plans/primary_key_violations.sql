-- uses: dim_warehouses, dim_products, dim_carriers, plant_product_bridge, fact_orders
SELECT 'dim_warehouses' AS table_name, key_value, count(*) AS rows
FROM (SELECT CAST(plant_id AS VARCHAR) AS key_value FROM dim_warehouses)
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', key_value, count(*)
FROM (SELECT CAST(product_id AS VARCHAR) AS key_value FROM dim_products)
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_carriers', key_value, count(*)
FROM (SELECT CAST(carrier_id AS VARCHAR) AS key_value FROM dim_carriers)
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'bridge_products_per_plant', key_value, count(*)
FROM (SELECT CASE WHEN plant_id IS NULL OR product_id IS NULL THEN NULL
                  ELSE plant_id || '|' || CAST(product_id AS VARCHAR) END AS key_value
      FROM plant_product_bridge)
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_orders', key_value, count(*)
FROM (SELECT CAST(order_id AS VARCHAR) AS key_value FROM fact_orders)
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1
