-- uses: daily_order_trend, order_calendar, utilization_series, carrier_transit_series, port_order_share, transit_histogram, transit_density, carrier_port_matrix, kpi_summary
SELECT 'daily_order_trend' AS dataset, count(*) AS row_count FROM daily_order_trend
UNION ALL
SELECT 'order_calendar' AS dataset, count(*) AS row_count FROM order_calendar
UNION ALL
SELECT 'utilization_series' AS dataset, count(*) AS row_count FROM utilization_series
UNION ALL
SELECT 'carrier_transit_series' AS dataset, count(*) AS row_count FROM carrier_transit_series
UNION ALL
SELECT 'port_order_share' AS dataset, count(*) AS row_count FROM port_order_share
UNION ALL
SELECT 'transit_histogram' AS dataset, count(*) AS row_count FROM transit_histogram
UNION ALL
SELECT 'transit_density' AS dataset, count(*) AS row_count FROM transit_density
UNION ALL
SELECT 'carrier_port_matrix' AS dataset, count(*) AS row_count FROM carrier_port_matrix
UNION ALL
SELECT 'kpi_summary' AS dataset, count(*) AS row_count FROM kpi_summary
