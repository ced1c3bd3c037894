-- uses: enriched_orders
SELECT carrier_id, destination_port, avg_transit_days, order_count,
       CAST(dense_rank() OVER (ORDER BY avg_transit_days ASC NULLS FIRST) AS INTEGER) AS rank_by_speed
FROM (
    SELECT carrier AS carrier_id, destination_port, avg(tpt_day_cnt) AS avg_transit_days,
           count(order_id) AS order_count
    FROM enriched_orders
    WHERE carrier IN (SELECT carrier FROM freight_rates)
    GROUP BY carrier, destination_port
)
