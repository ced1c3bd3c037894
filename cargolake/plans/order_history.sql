WITH landings AS (SELECT DISTINCT order_id, landed_at AS seen_at FROM order_list WHERE order_id IS NOT NULL),
current_rows AS (
    SELECT l.seen_at, o.*
    FROM landings l JOIN order_list o ON o.order_id = l.order_id AND o.landed_at <= l.seen_at
    QUALIFY row_number() OVER (
        PARTITION BY l.order_id, l.seen_at
        ORDER BY o.order_date ASC NULLS FIRST, o.origin_port ASC NULLS FIRST, o.carrier ASC NULLS FIRST,
                 o.product_id ASC NULLS FIRST, o.plant_code ASC NULLS FIRST, o.destination_port ASC NULLS FIRST,
                 o.unit_quantity ASC NULLS FIRST, o.weight ASC NULLS FIRST, o.customer ASC NULLS FIRST,
                 o.landed_at ASC NULLS FIRST, o.service_level ASC NULLS FIRST, o.source_file ASC NULLS FIRST
    ) = 1
),
steps AS (
    SELECT *, to_json([order_date::VARCHAR, origin_port, carrier, product_id::VARCHAR, plant_code, destination_port,
                       unit_quantity::VARCHAR, weight::VARCHAR, customer, service_level])::VARCHAR AS content
    FROM current_rows
),
started AS (
    SELECT * FROM steps
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY seen_at)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to,
       coalesce(unit_quantity > 0, false) AS accepted, order_date, origin_port, carrier, product_id, plant_code,
       destination_port, unit_quantity, weight, customer, service_level
FROM started
WINDOW w AS (PARTITION BY order_id ORDER BY seen_at)
