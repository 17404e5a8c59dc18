"""paddock: a Spark-native racing-results warehouse.

The library turns paginated, nested racing-API pages into flat typed tables,
merges them into season-partitioned staged history, and builds a star schema
(dimensions and facts) plus racing analytics and data-quality checks on top.

Layout:

- ``functions``: Column expressions (duration parsing, lenient casts, keys, flags).
- ``operators``: reusable DataFrame operators (flattening, conformance, keyed
  upserts, skew-safe group extremes, lookups, quality checks).
- ``sources``: readers and writers (source tables, API pages, raw archives,
  the warehouse, the HTTP fetcher).
- ``plans``: the racing models and jobs composed from the operators.
- ``streaming``: the incremental page consumer built on Structured Streaming.
"""

__version__ = "0.1.0"
