-- uses: carrier_performance, dim_carriers
SELECT p.carrier_id, p.destination_port, p.avg_transit_days, p.order_count, p.rank_by_speed
FROM carrier_performance p JOIN dim_carriers d ON p.carrier_id = d.carrier_id
