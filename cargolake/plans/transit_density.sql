-- uses: fact_orders
WITH v AS (SELECT CAST(estimated_transit_days AS DOUBLE) AS x FROM fact_orders WHERE estimated_transit_days IS NOT NULL),
s AS (
    SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM v HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 199 AS t FROM s CROSS JOIN range(200))
SELECT g.point, g.t AS transit_days,
       sum(exp(-pow((g.t - v.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 15 AS density
FROM g CROSS JOIN s CROSS JOIN v
GROUP BY g.point, g.t, s.n, s.h, s.hi, s.lo
