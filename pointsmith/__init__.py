"""Points-ledger analytics on Spark.

A staff points campaign expressed as DataFrame jobs: typed table scans, CSV
ingest of rosters and pass lists, keyed merges, once-only grants, capped and
stock-limited admission of signed scans, refunds, ledger-derived balances,
reconciliation, rankings, dashboard metrics and request-log reports, plus
Structured Streaming versions of the online paths.

Operators live in ``pointsmith.operators`` and take and return DataFrames.
Jobs in ``pointsmith.plans`` read a folder of tables and run one operator
end to end, writing any snapshots they produce.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
