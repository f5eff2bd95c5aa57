"""Predefined queries on the plant tables in `shadowsift.sources.plant_tables`.

Each takes a SparkSession and the folder containing the tables, and returns a DataFrame. Queries that write
tables also take an `output` folder, by default a new one under `spark.checkpoint.dir`. Forests use
the quick size preset, except in `fit_full_size_forest`.

Where a query can be expressed in SQL, the matching `*_sql` module provides a DuckDB reference
implementation, and the tests compare the two.
"""
