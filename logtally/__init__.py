"""logtally: web-server access-log analytics on Apache Spark.

The package turns raw access logs (text layouts and collector JSON lines)
into a typed, hour-partitioned Parquet store, resolves client addresses to
countries and cities, and computes traffic, latency, visitor, abuse and
per-endpoint diagnostic reports.  Every report is a lazy DataFrame built
from Spark's own expressions, so the same code runs on a laptop and on a
cluster.

Layout:

* ``logtally.schema``      -- stored and analysis column sets.
* ``logtally.functions``   -- column expressions (time buckets, status and
  agent classes, request splitting, address parsing).
* ``logtally.sources``     -- readers for text layouts, JSON lines and
  Parquet stores written by different writers.
* ``logtally.operators``   -- reports over the analysis view.
* ``logtally.plans``       -- end-to-end jobs over a folder of tables:
  conversion, backfill, refresh, dashboards.
* ``logtally.streaming``   -- Structured Streaming versions of ingestion
  and the live reports.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
