"""Jobs and analyses exposed as ``(spark, data_dir) -> DataFrame`` functions over exported tables.

``data_dir`` contains one ``<name>.parquet`` per table, as described in ``inputs``. Queries that
need folders, a stream or a stored table create them in the shared scratch directory and then run
the production job. Queries that persist their result take a new ``target`` directory, which also
defaults to a scratch location.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries for the tests.
"""
