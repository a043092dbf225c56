"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per table, and returns a
DataFrame. Queries that run a full job write its outputs to a new directory under ``spark.checkpoint.dir``.

Constants ending in ``_SQL`` define the equivalent DuckDB queries; the tests compare the two results.
"""
