"""Incremental link harvesting and metadata enrichment on Spark.

The library finds video keys in link and tweet tables, removes the keys that are
already collected, looks the rest up through a metadata service with bounded
retries, and appends records or tombstones to date-partitioned JSON tables.

Subpackages:

- ``functions``: column expressions (key rules on links, record flattening, time).
- ``sources``: table loading, the stored JSON snippet tables, CSV worklists.
- ``operators``: DataFrame-to-DataFrame building blocks (frontiers, lookups, reports).
- ``plans``: complete queries and jobs over a folder of tables.
- ``streaming``: the same frontiers and collection kept current with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
