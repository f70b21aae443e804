"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

They run the analyses in `creditroll.plans` with their standard settings. Queries that write output
use a new directory under `spark.checkpoint.dir`; call the plan directly to choose the location or
to resume a run. Where a query can be expressed in SQL, the equivalent DuckDB statement follows it,
and the tests assert that both return the same result.
"""
