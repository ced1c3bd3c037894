WITH judged AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date ASC NULLS FIRST, origin_port ASC NULLS FIRST, carrier ASC NULLS FIRST,
                 product_id ASC NULLS FIRST, plant_code ASC NULLS FIRST, destination_port ASC NULLS FIRST,
                 unit_quantity ASC NULLS FIRST, weight ASC NULLS FIRST, customer ASC NULLS FIRST,
                 landed_at ASC NULLS FIRST, service_level ASC NULLS FIRST, source_file ASC NULLS FIRST
    ) AS place
    FROM order_list
),
outcomes AS (
    SELECT source_file, CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN place > 1 THEN 'superseded'
        WHEN coalesce(unit_quantity, 0) <= 0 THEN 'no_quantity'
        WHEN plant_code IS NULL OR plant_code NOT IN (SELECT plant_code FROM wh_capacities) THEN 'unknown_plant'
        WHEN carrier IS NULL OR carrier NOT IN (SELECT carrier FROM freight_rates) THEN 'unknown_carrier'
        ELSE 'loaded' END AS outcome
    FROM judged
)
SELECT source_file, count(*) AS line_count,
       count(*) FILTER (outcome = 'no_order_id') AS no_order_id,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'no_quantity') AS no_quantity,
       count(*) FILTER (outcome = 'unknown_plant') AS unknown_plant,
       count(*) FILTER (outcome = 'unknown_carrier') AS unknown_carrier,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM outcomes GROUP BY source_file
