SELECT DISTINCT product_id FROM products_per_plant
