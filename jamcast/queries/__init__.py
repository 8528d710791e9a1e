"""Query entry points for the jobs and operators: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write output use a new
directory in the shared scratch space. Each ``*_sql`` module provides reference DuckDB SQL for the
corresponding query module, and the tests compare their results.
"""
