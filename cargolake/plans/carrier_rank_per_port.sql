-- uses: carrier_performance
SELECT carrier_id, destination_port, avg_transit_days, order_count,
       CAST(rank() OVER (PARTITION BY destination_port ORDER BY avg_transit_days ASC NULLS FIRST) AS INTEGER)
           AS rank_by_speed
FROM carrier_performance
