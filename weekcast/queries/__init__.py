"""Predefined queries over a data directory, using the default settings.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any tables or models are written to a new work directory that
lasts for the lifetime of the Spark application; use ``weekcast.plans`` and ``weekcast.streaming`` for durable output.

A query module's companion ``*_sql`` module holds the reference DuckDB SQL that the tests compare its results against.
"""
