-- uses: enriched_orders
SELECT order_id, product_id, plant_code AS plant_id, carrier AS carrier_id, destination_port, unit_quantity,
       weight AS unit_weight, order_date, tpt_day_cnt AS estimated_transit_days, estimated_delivery_date
FROM enriched_orders
WHERE plant_code IN (SELECT plant_code FROM wh_capacities)
  AND carrier IN (SELECT carrier FROM freight_rates)
