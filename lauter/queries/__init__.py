"""Built-in jobs over the brewery tables, with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` per input table. Jobs that persist layers write them to a
new workspace under ``spark.checkpoint.dir`` and return the data read back from it. Each
``*_sql`` module defines equivalent DuckDB queries, which the tests use as a reference.
"""
