"""Ready-to-run queries.

Each function takes ``(spark, base)``, where ``base`` is the folder holding the
source tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs that
write take their output folder from the session's shared checkpoint folder.
Where plain SQL can state a query's result, the module also carries that SQL
as a constant named after what it computes; the tests run it in DuckDB over
the same tables and compare.
"""
