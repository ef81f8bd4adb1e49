"""Ready-to-run queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a temporary warehouse under
``spark.checkpoint.dir`` and return the stored result; the input tables are never modified. ``sql/`` contains
reference SQL implementations of most queries.
"""
