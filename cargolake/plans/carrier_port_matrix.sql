-- uses: carrier_performance
SELECT carrier_id,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTCAS') AS PTCAS,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTHOL') AS PTHOL,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTIRO') AS PTIRO,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTLUM') AS PTLUM,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTNIB') AS PTNIB,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTQUA') AS PTQUA,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTVEL') AS PTVEL,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTWEN') AS PTWEN,
       avg(avg_transit_days) FILTER (WHERE destination_port = 'PTZER') AS PTZER
FROM carrier_performance
WHERE carrier_id IS NOT NULL AND destination_port IS NOT NULL
GROUP BY carrier_id
HAVING count(avg_transit_days) FILTER (
    WHERE destination_port IN ('PTCAS', 'PTHOL', 'PTIRO', 'PTLUM', 'PTNIB', 'PTQUA', 'PTVEL', 'PTWEN', 'PTZER')) > 0
