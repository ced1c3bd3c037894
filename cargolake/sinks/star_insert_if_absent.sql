-- uses: dim_warehouses, dim_products, dim_carriers, plant_product_bridge, fact_orders
WITH firsts AS (
    SELECT 'dim_warehouses' AS table_name, count(DISTINCT plant_id) AS n FROM dim_warehouses
    UNION ALL SELECT 'dim_products', count(DISTINCT product_id) FROM dim_products
    UNION ALL SELECT 'dim_carriers', count(DISTINCT carrier_id) FROM dim_carriers
    UNION ALL SELECT 'bridge_products_per_plant', count(*) FROM (
        SELECT DISTINCT plant_id, product_id FROM plant_product_bridge
        WHERE plant_id IS NOT NULL AND product_id IS NOT NULL)
    UNION ALL SELECT 'fact_orders', count(DISTINCT order_id) FROM fact_orders
)
SELECT 1 AS run, table_name, n AS inserted_rows FROM firsts
UNION ALL
SELECT 2, table_name, 0 FROM firsts
