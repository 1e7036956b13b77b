"""starwright: a Spark-native dimensional sales warehouse.

The package turns daily source extracts into slowly changing dimensions with
stable surrogate keys, keeps an order-line fact current from a change table or
a change-message stream, catalogs binary assets, and answers sales, shipping
and pipeline-monitoring questions over the resulting star schema.

Layout:
  functions/  column expressions (date keys, line totals, codes, LSNs)
  sources/    source tables, the versioned table store, staging, object I/O
  operators/  generic operators: surrogate keys, SCD merges, lookups, CDC netting
  plans/      the sales model: dimension loads, facts, flat view, KPIs, ops panels
  streaming/  publishing and consuming change messages with Structured Streaming
"""

__version__ = "0.1.0"
