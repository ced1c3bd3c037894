-- uses: enriched_orders
SELECT DISTINCT carrier
FROM enriched_orders
WHERE carrier IS NULL OR carrier NOT IN (SELECT carrier FROM freight_rates)
