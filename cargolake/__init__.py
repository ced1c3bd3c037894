"""cargolake: a Spark-native logistics mart for supply-chain order data.

It reads order, freight, capacity, cost, product and port feeds, builds one
enriched row per order, a five-table star schema and three analytic tables,
and serves reports, dashboard datasets, data checks, sinks and streaming
refreshes on top of them.  Every step is a DataFrame plan; nothing large ever
passes through the Spark driver.

Importing the package has no side effects.
"""

__version__ = "0.1.0"
