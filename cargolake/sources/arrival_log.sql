SELECT source_file, min(landed_at) AS landed_at, count(*) AS row_count FROM order_list GROUP BY source_file
