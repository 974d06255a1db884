"""General table work: keyed aggregates, joins, set operations, report
completion and keyed upserts."""
