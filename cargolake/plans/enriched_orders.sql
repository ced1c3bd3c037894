WITH picked AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY order_date ASC NULLS FIRST, origin_port ASC NULLS FIRST, carrier ASC NULLS FIRST,
                     product_id ASC NULLS FIRST, plant_code ASC NULLS FIRST, destination_port ASC NULLS FIRST,
                     unit_quantity ASC NULLS FIRST, weight ASC NULLS FIRST, customer ASC NULLS FIRST,
                     landed_at ASC NULLS FIRST, service_level ASC NULLS FIRST, source_file ASC NULLS FIRST
        ) AS rn
        FROM order_list
    ) WHERE rn = 1
),
lanes AS (
    SELECT carrier, orig_port_cd, dest_port_cd, tpt_day_cnt, carrier_type FROM (
        SELECT *, row_number() OVER (
            PARTITION BY carrier, orig_port_cd, dest_port_cd
            ORDER BY tpt_day_cnt ASC NULLS LAST, carrier_type ASC NULLS LAST
        ) AS rn
        FROM freight_rates
    ) WHERE rn = 1
),
cap AS (SELECT plant_code, min(daily_capacity) AS daily_capacity FROM wh_capacities GROUP BY plant_code),
cst AS (SELECT plant_code, min(unit_storage_cost) AS unit_storage_cost FROM wh_costs GROUP BY plant_code)
SELECT p.order_id, p.order_date, p.origin_port, p.carrier, p.product_id, p.plant_code, p.destination_port,
       p.unit_quantity, coalesce(p.weight, CAST(0.0 AS DOUBLE)) AS weight, p.customer, p.service_level,
       p.source_file, p.landed_at, l.tpt_day_cnt, l.carrier_type, cap.daily_capacity, cst.unit_storage_cost,
       CAST(p.order_date + l.tpt_day_cnt AS DATE) AS estimated_delivery_date
FROM picked p
LEFT JOIN lanes l
  ON p.carrier = l.carrier AND p.origin_port = l.orig_port_cd AND p.destination_port = l.dest_port_cd
LEFT JOIN cap ON p.plant_code = cap.plant_code
LEFT JOIN cst ON p.plant_code = cst.plant_code
WHERE p.unit_quantity > 0
