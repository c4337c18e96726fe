"""pillbox: retail-pharmacy data processing on Apache Spark.

Subpackages: `sources` (reading tables, request logs, exports, JDBC),
`functions` (column expressions), `operators` (relational building blocks,
integrity checks, change jobs), `plans` (the named jobs: lists, reports,
analytics, audits, till requests, table changes, SQL registration) and
`streaming` (continuous jobs over the request log and receipts).
"""

__version__ = "0.1.0"
