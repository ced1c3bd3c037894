-- uses: fact_orders, warehouse_health, carrier_performance, order_routing_priority
SELECT 'fact_orders' AS table_name, 'plant_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key, plant_id AS value FROM fact_orders WHERE NOT (plant_id IS NULL OR length(plant_id) <= 20)
UNION ALL
SELECT 'fact_orders' AS table_name, 'carrier_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key, carrier_id AS value FROM fact_orders WHERE NOT (carrier_id IS NULL OR length(carrier_id) <= 20)
UNION ALL
SELECT 'fact_orders' AS table_name, 'destination_port' AS column_name, CAST(order_id AS VARCHAR) AS row_key, destination_port AS value FROM fact_orders WHERE NOT (destination_port IS NULL OR length(destination_port) <= 20)
UNION ALL
SELECT 'fact_orders' AS table_name, 'unit_weight' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CASE WHEN isnan(unit_weight) THEN 'NaN' WHEN unit_weight = 'infinity'::DOUBLE THEN 'Infinity' WHEN unit_weight = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(unit_weight AS VARCHAR) END AS value FROM fact_orders WHERE NOT (unit_weight IS NULL OR TRY_CAST(TRY_CAST(CAST(unit_weight AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) IS NOT NULL)
UNION ALL
SELECT 'warehouse_health' AS table_name, 'plant_id' AS column_name, plant_id AS row_key, plant_id AS value FROM warehouse_health WHERE NOT (plant_id IS NULL OR length(plant_id) <= 20)
UNION ALL
SELECT 'warehouse_health' AS table_name, 'utilization_pct' AS column_name, plant_id AS row_key, CASE WHEN isnan(utilization_pct) THEN 'NaN' WHEN utilization_pct = 'infinity'::DOUBLE THEN 'Infinity' WHEN utilization_pct = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(utilization_pct AS VARCHAR) END AS value FROM warehouse_health WHERE NOT (utilization_pct IS NULL OR TRY_CAST(TRY_CAST(CAST(utilization_pct AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(5, 2)) IS NOT NULL)
UNION ALL
SELECT 'warehouse_health' AS table_name, 'unit_storage_cost' AS column_name, plant_id AS row_key, CASE WHEN isnan(unit_storage_cost) THEN 'NaN' WHEN unit_storage_cost = 'infinity'::DOUBLE THEN 'Infinity' WHEN unit_storage_cost = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(unit_storage_cost AS VARCHAR) END AS value FROM warehouse_health WHERE NOT (unit_storage_cost IS NULL OR TRY_CAST(TRY_CAST(CAST(unit_storage_cost AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 4)) IS NOT NULL)
UNION ALL
SELECT 'carrier_performance' AS table_name, 'carrier_id' AS column_name, concat_ws('|', carrier_id, destination_port) AS row_key, carrier_id AS value FROM carrier_performance WHERE NOT (carrier_id IS NULL OR length(carrier_id) <= 20)
UNION ALL
SELECT 'carrier_performance' AS table_name, 'destination_port' AS column_name, concat_ws('|', carrier_id, destination_port) AS row_key, destination_port AS value FROM carrier_performance WHERE NOT (destination_port IS NULL OR length(destination_port) <= 20)
UNION ALL
SELECT 'carrier_performance' AS table_name, 'avg_transit_days' AS column_name, concat_ws('|', carrier_id, destination_port) AS row_key, CASE WHEN isnan(avg_transit_days) THEN 'NaN' WHEN avg_transit_days = 'infinity'::DOUBLE THEN 'Infinity' WHEN avg_transit_days = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(avg_transit_days AS VARCHAR) END AS value FROM carrier_performance WHERE NOT (avg_transit_days IS NULL OR TRY_CAST(TRY_CAST(CAST(avg_transit_days AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(6, 2)) IS NOT NULL)
UNION ALL
SELECT 'order_routing_priority' AS table_name, 'utilization_pct' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CASE WHEN isnan(utilization_pct) THEN 'NaN' WHEN utilization_pct = 'infinity'::DOUBLE THEN 'Infinity' WHEN utilization_pct = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(utilization_pct AS VARCHAR) END AS value FROM order_routing_priority WHERE NOT (utilization_pct IS NULL OR TRY_CAST(TRY_CAST(CAST(utilization_pct AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(5, 2)) IS NOT NULL)
UNION ALL
SELECT 'order_routing_priority' AS table_name, 'risk_score' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CASE WHEN isnan(risk_score) THEN 'NaN' WHEN risk_score = 'infinity'::DOUBLE THEN 'Infinity' WHEN risk_score = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(risk_score AS VARCHAR) END AS value FROM order_routing_priority WHERE NOT (risk_score IS NULL OR TRY_CAST(TRY_CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(8, 2)) IS NOT NULL)
