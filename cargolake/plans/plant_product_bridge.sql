SELECT DISTINCT plant_code AS plant_id, product_id
FROM products_per_plant
WHERE plant_code IN (SELECT plant_code FROM wh_capacities)
