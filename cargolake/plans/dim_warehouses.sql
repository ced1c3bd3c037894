SELECT DISTINCT c.plant_code AS plant_id, c.daily_capacity, k.unit_storage_cost
FROM wh_capacities c LEFT JOIN wh_costs k ON c.plant_code = k.plant_code
