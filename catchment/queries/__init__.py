"""Built-in queries. Each takes a Spark session and a data directory and returns a DataFrame.

A data directory contains the Parquet tables declared in :mod:`catchment.sources.tables`. Queries write any
intermediate output to scratch folders; call the underlying job or stream directly to keep that output.

Each ``*_sql`` module provides reference DuckDB SQL for the corresponding query module, for use in tests.
"""
