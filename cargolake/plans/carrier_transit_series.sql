-- uses: carrier_performance
SELECT carrier_id, avg(avg_transit_days) AS avg_transit_days FROM carrier_performance GROUP BY carrier_id
