SELECT 'order_list' AS table_name, count(*) AS row_count FROM order_list
UNION ALL SELECT 'freight_rates', count(*) FROM freight_rates
UNION ALL SELECT 'wh_capacities', count(*) FROM wh_capacities
UNION ALL SELECT 'wh_costs', count(*) FROM wh_costs
UNION ALL SELECT 'products_per_plant', count(*) FROM products_per_plant
UNION ALL SELECT 'plant_ports', count(*) FROM plant_ports
