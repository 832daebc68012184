"""Report queries, each a function of `(spark, data_dir)`, where `data_dir` holds the Parquet tables.

Queries that publish files write to a new folder under `spark.checkpoint.dir`; to choose the location,
call the underlying job. Where a result can be expressed in SQL, an equivalent DuckDB statement is defined
next to the query. These are straightforward reference implementations that the tests compare the queries against.
"""
