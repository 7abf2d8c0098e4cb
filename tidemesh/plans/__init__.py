"""Query plans: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as
``<data_dir>/<table>.parquet``.  Optional keyword parameters (boxes, time
ranges, mesh ids) have documented defaults.  SQL constants beside a plan
state the same result for DuckDB and are used by the tests.
"""
