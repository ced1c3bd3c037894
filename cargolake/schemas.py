"""Declared schemas, raw header names, serving types and keys, as plain data."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed name -> table name in the landing folder.
FEED_TABLES = {
    "orders": "order_list",
    "freight": "freight_rates",
    "capacity": "wh_capacities",
    "cost": "wh_costs",
    "products": "products_per_plant",
    "ports": "plant_ports",
}

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("origin_port", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("destination_port", T.StringType()),
        T.StructField("unit_quantity", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("customer", T.StringType()),
        T.StructField("service_level", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FREIGHT_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("orig_port_cd", T.StringType()),
        T.StructField("dest_port_cd", T.StringType()),
        T.StructField("min_wgh_qty", T.DoubleType()),
        T.StructField("max_wgh_qty", T.DoubleType()),
        T.StructField("svc_cd", T.StringType()),
        T.StructField("minimum_cost", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("mode_dsc", T.StringType()),
        T.StructField("tpt_day_cnt", T.IntegerType()),
        T.StructField("carrier_type", T.StringType()),
    ]
)

CAPACITY_SCHEMA = T.StructType(
    [T.StructField("plant_code", T.StringType()), T.StructField("daily_capacity", T.IntegerType())]
)
COST_SCHEMA = T.StructType(
    [T.StructField("plant_code", T.StringType()), T.StructField("unit_storage_cost", T.DoubleType())]
)
PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("plant_code", T.StringType()), T.StructField("product_id", T.LongType())]
)
PORTS_SCHEMA = T.StructType(
    [T.StructField("plant_code", T.StringType()), T.StructField("port", T.StringType())]
)

FEED_SCHEMAS = {
    "orders": ORDER_SCHEMA,
    "freight": FREIGHT_SCHEMA,
    "capacity": CAPACITY_SCHEMA,
    "cost": COST_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "ports": PORTS_SCHEMA,
}

# Raw CSV header -> canonical column, per feed, as the feeds arrive from the
# spreadsheet export.  The capacity header really ends in a space; headers are
# trimmed before lookup, so the map holds the trimmed form.  Columns that are
# not listed keep their own header as their name.
RAW_HEADERS = {
    "orders": {
        "Order ID": "order_id",
        "Order Date": "order_date",
        "Origin Port": "origin_port",
        "Carrier": "carrier",
        "Product ID": "product_id",
        "Plant Code": "plant_code",
        "Destination Port": "destination_port",
        "Unit quantity": "unit_quantity",
        "Weight": "weight",
    },
    "freight": {"Carrier": "carrier", "Carrier type": "carrier_type"},
    "capacity": {"Plant ID": "plant_code", "Daily Capacity": "daily_capacity"},
    "cost": {"WH": "plant_code", "Cost/unit": "unit_storage_cost"},
    "products": {"Plant Code": "plant_code", "Product ID": "product_id"},
    "ports": {"Plant Code": "plant_code", "Port": "port"},
}

# Enriched order columns, in output order.
ENRICHED_COLUMNS = [f.name for f in ORDER_SCHEMA.fields] + [
    "tpt_day_cnt",
    "carrier_type",
    "daily_capacity",
    "unit_storage_cost",
    "estimated_delivery_date",
]

# The eight mart tables, in load order (parents before children).
MART_TABLES = [
    "dim_warehouses",
    "dim_products",
    "dim_carriers",
    "bridge_products_per_plant",
    "fact_orders",
    "warehouse_health",
    "carrier_performance",
    "order_routing_priority",
]
STAR_TABLES = MART_TABLES[:5]
ANALYTIC_TABLES = MART_TABLES[5:]

# Primary keys of the star tables.
PRIMARY_KEYS = {
    "dim_warehouses": ["plant_id"],
    "dim_products": ["product_id"],
    "dim_carriers": ["carrier_id"],
    "bridge_products_per_plant": ["plant_id", "product_id"],
    "fact_orders": ["order_id"],
}

# Surrogate id column of each analytic serving table.
SURROGATE_IDS = {
    "warehouse_health": "health_id",
    "carrier_performance": "performance_id",
    "order_routing_priority": "priority_id",
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("bridge_products_per_plant", "plant_id", "dim_warehouses", "plant_id"),
    ("bridge_products_per_plant", "product_id", "dim_products", "product_id"),
    ("fact_orders", "plant_id", "dim_warehouses", "plant_id"),
    ("fact_orders", "product_id", "dim_products", "product_id"),
    ("fact_orders", "carrier_id", "dim_carriers", "carrier_id"),
    ("warehouse_health", "plant_id", "dim_warehouses", "plant_id"),
    ("carrier_performance", "carrier_id", "dim_carriers", "carrier_id"),
    ("order_routing_priority", "order_id", "fact_orders", "order_id"),
]

# Longest code the serving store accepts (VARCHAR(20)).
CODE_LENGTH = 20

# Serving column types that can refuse a value: (table, column) -> kind.
# A kind is ("code",) for a bounded code or ("decimal", precision, scale).
SERVING_CHECKS = {
    ("fact_orders", "plant_id"): ("code",),
    ("fact_orders", "carrier_id"): ("code",),
    ("fact_orders", "destination_port"): ("code",),
    ("fact_orders", "unit_weight"): ("decimal", 10, 2),
    ("warehouse_health", "plant_id"): ("code",),
    ("warehouse_health", "utilization_pct"): ("decimal", 5, 2),
    ("warehouse_health", "unit_storage_cost"): ("decimal", 10, 4),
    ("carrier_performance", "carrier_id"): ("code",),
    ("carrier_performance", "destination_port"): ("code",),
    ("carrier_performance", "avg_transit_days"): ("decimal", 6, 2),
    ("order_routing_priority", "utilization_pct"): ("decimal", 5, 2),
    ("order_routing_priority", "risk_score"): ("decimal", 8, 2),
}

# Row key used when reporting a rejected or set-aside row.
ROW_KEYS = {
    "dim_warehouses": ["plant_id"],
    "dim_products": ["product_id"],
    "dim_carriers": ["carrier_id"],
    "bridge_products_per_plant": ["plant_id", "product_id"],
    "fact_orders": ["order_id"],
    "warehouse_health": ["plant_id"],
    "carrier_performance": ["carrier_id", "destination_port"],
    "order_routing_priority": ["order_id"],
}
