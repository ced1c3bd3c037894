-- uses: fact_orders
WITH v AS (SELECT CAST(estimated_transit_days AS DOUBLE) AS x FROM fact_orders WHERE estimated_transit_days IS NOT NULL),
s AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v HAVING count(*) > 0
),
counts AS (
    SELECT least(CAST(floor((v.x - s.lo) * 15 / (s.hi - s.lo)) AS INTEGER), 14) AS bin, count(*) AS orders
    FROM v, s GROUP BY 1
)
SELECT CAST(b.range AS INTEGER) AS bin,
       s.lo + CAST(b.range AS DOUBLE) * ((s.hi - s.lo) / 15) AS bin_start,
       s.lo + CAST(b.range + 1 AS DOUBLE) * ((s.hi - s.lo) / 15) AS bin_end,
       coalesce(c.orders, 0) AS orders
FROM s CROSS JOIN range(15) b
LEFT JOIN counts c ON c.bin = b.range
