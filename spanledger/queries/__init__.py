"""Built-in queries over a data directory of named Parquet tables.

Every query is a function of ``(spark, data_dir)``. Queries that write output use a new scratch
directory and never modify the data directory. The ``*_sql`` modules contain equivalent queries in
plain DuckDB SQL, which the tests use as a reference.
"""
