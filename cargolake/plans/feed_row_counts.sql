SELECT 'orders' AS feed, count(*) AS row_count FROM order_list
UNION ALL SELECT 'freight', count(*) FROM freight_rates
UNION ALL SELECT 'capacity', count(*) FROM wh_capacities
UNION ALL SELECT 'cost', count(*) FROM wh_costs
UNION ALL SELECT 'products', count(*) FROM products_per_plant
UNION ALL SELECT 'ports', count(*) FROM plant_ports
