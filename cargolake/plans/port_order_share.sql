-- uses: fact_orders
SELECT destination_port, orders,
       CAST(round(CAST(CAST(CAST(orders AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1)
            AS DOUBLE) AS share_pct
FROM (
    SELECT destination_port, count(*) AS orders, sum(count(*)) OVER () AS total
    FROM fact_orders
    WHERE destination_port IS NOT NULL
    GROUP BY destination_port
)
