"""Predefined queries over the project's tables.

Each takes a SparkSession and the tables directory (see `yearling.sources.tables`) and returns a
DataFrame. Jobs that write output use a temporary directory here; call them through
`yearling.plans` or `yearling.streaming` to keep their output. Each `<topic>_sql` module holds
the DuckDB reference SQL for its `<topic>`, which the tests compare results against.
"""
