"""Merchant analytics on Spark.

One wide table of card purchases (merchant and customer attributes already
joined in) feeds business, sector and customer KPI reports, customer segment
reports, per-merchant scorecards, visit-frequency histograms and the loaders,
exports and table operations around them.  Every report is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans it and the same code runs on a laptop or a cluster.

Layout:

* :mod:`tillroll.functions` - column expressions (missing-value tests, the six
  KPI measures, month arithmetic, visit bands).
* :mod:`tillroll.sources` - readers: catalog tables, raw tab-separated lines,
  JSON lines, concept (segment) resolution.
* :mod:`tillroll.sinks` - JSON-lines and text exports, the month-partitioned
  loader for raw lines.
* :mod:`tillroll.plans` - the reports.
* :mod:`tillroll.operators` - general table work: keyed aggregates, joins, set
  operations, report completion, keyed upserts.
* :mod:`tillroll.streaming` - incremental KPI maintenance and raw-line ingest.
* :mod:`tillroll.jobs` - ready-to-run jobs over a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "sinks", "plans", "operators", "streaming", "jobs"]
