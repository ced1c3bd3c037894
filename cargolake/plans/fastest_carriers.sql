-- uses: enriched_orders
SELECT carrier, avg(tpt_day_cnt) AS avg_transit_days, count(order_id) AS order_count
FROM enriched_orders
GROUP BY carrier
ORDER BY avg_transit_days ASC NULLS FIRST, carrier ASC NULLS FIRST
LIMIT 10
