WITH runs AS (SELECT DISTINCT CAST(landed_at AS DATE) AS report_date FROM order_list),
seen AS (
    SELECT r.report_date, o.*
    FROM runs r JOIN order_list o ON CAST(o.landed_at AS DATE) <= r.report_date
    QUALIFY row_number() OVER (
        PARTITION BY r.report_date, o.order_id
        ORDER BY o.order_date ASC NULLS FIRST, o.origin_port ASC NULLS FIRST, o.carrier ASC NULLS FIRST,
                 o.product_id ASC NULLS FIRST, o.plant_code ASC NULLS FIRST, o.destination_port ASC NULLS FIRST,
                 o.unit_quantity ASC NULLS FIRST, o.weight ASC NULLS FIRST, o.customer ASC NULLS FIRST,
                 o.landed_at ASC NULLS FIRST, o.service_level ASC NULLS FIRST, o.source_file ASC NULLS FIRST
    ) = 1
),
counted AS (
    SELECT plant_code, report_date, count(order_id) AS daily_order_count
    FROM seen WHERE unit_quantity > 0 GROUP BY plant_code, report_date
),
cap AS (SELECT plant_code, min(daily_capacity) AS daily_capacity FROM wh_capacities GROUP BY plant_code),
cst AS (SELECT plant_code, min(unit_storage_cost) AS unit_storage_cost FROM wh_costs GROUP BY plant_code)
SELECT c.plant_code AS plant_id, c.report_date, c.daily_order_count,
       round(c.daily_order_count / nullif(cap.daily_capacity, 0) * 100, 2) AS utilization_pct, cst.unit_storage_cost
FROM counted c LEFT JOIN cap ON c.plant_code = cap.plant_code LEFT JOIN cst ON c.plant_code = cst.plant_code
