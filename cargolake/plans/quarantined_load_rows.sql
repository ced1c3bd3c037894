-- uses: dim_warehouses, dim_products, dim_carriers, plant_product_bridge, fact_orders, warehouse_health, carrier_performance, order_routing_priority
WITH fact_flags AS (
    SELECT order_id,
           CASE WHEN (plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL))
                  OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
                  OR (carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM dim_carriers WHERE carrier_id IS NOT NULL))
                THEN 'foreign_key'
                WHEN NOT ((plant_id IS NULL OR length(plant_id) <= 20) AND (carrier_id IS NULL OR length(carrier_id) <= 20) AND (destination_port IS NULL OR length(destination_port) <= 20) AND (unit_weight IS NULL OR TRY_CAST(TRY_CAST(CAST(unit_weight AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) IS NOT NULL))
                THEN 'type' END AS reason
    FROM fact_orders
),
health_flags AS (
    SELECT plant_id,
           CASE WHEN plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL)
                THEN 'foreign_key'
                WHEN NOT ((plant_id IS NULL OR length(plant_id) <= 20) AND (utilization_pct IS NULL OR TRY_CAST(TRY_CAST(CAST(utilization_pct AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(5, 2)) IS NOT NULL) AND (unit_storage_cost IS NULL OR TRY_CAST(TRY_CAST(CAST(unit_storage_cost AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 4)) IS NOT NULL))
                THEN 'type' END AS reason
    FROM warehouse_health
),
perf_flags AS (
    SELECT carrier_id, destination_port,
           CASE WHEN carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM dim_carriers WHERE carrier_id IS NOT NULL)
                THEN 'foreign_key'
                WHEN NOT ((carrier_id IS NULL OR length(carrier_id) <= 20) AND (destination_port IS NULL OR length(destination_port) <= 20) AND (avg_transit_days IS NULL OR TRY_CAST(TRY_CAST(CAST(avg_transit_days AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(6, 2)) IS NOT NULL))
                THEN 'type' END AS reason
    FROM carrier_performance
),
bridge_flags AS (
    SELECT plant_id, product_id,
           CASE WHEN (plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM dim_warehouses WHERE plant_id IS NOT NULL))
                  OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
                THEN 'foreign_key' END AS reason
    FROM plant_product_bridge
),
priority_flags AS (
    SELECT order_id,
           CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)
                THEN 'foreign_key'
                WHEN NOT ((utilization_pct IS NULL OR TRY_CAST(TRY_CAST(CAST(utilization_pct AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(5, 2)) IS NOT NULL) AND (risk_score IS NULL OR TRY_CAST(TRY_CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(8, 2)) IS NOT NULL)) THEN 'type'
                WHEN order_id IN (SELECT order_id FROM fact_flags WHERE reason IS NOT NULL) THEN 'parent' END AS reason
    FROM order_routing_priority
)
SELECT 'fact_orders' AS table_name, CAST(order_id AS VARCHAR) AS row_key, reason FROM fact_flags WHERE reason IS NOT NULL
UNION ALL
SELECT 'warehouse_health', plant_id, reason FROM health_flags WHERE reason IS NOT NULL
UNION ALL
SELECT 'carrier_performance', concat_ws('|', carrier_id, destination_port), reason FROM perf_flags WHERE reason IS NOT NULL
UNION ALL
SELECT 'bridge_products_per_plant', concat_ws('|', plant_id, CAST(product_id AS VARCHAR)), reason
FROM bridge_flags WHERE reason IS NOT NULL
UNION ALL
SELECT 'order_routing_priority', CAST(order_id AS VARCHAR), reason FROM priority_flags WHERE reason IS NOT NULL
