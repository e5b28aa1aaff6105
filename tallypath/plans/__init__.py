"""Predefined queries over a directory of Parquet tables, each a function of `(spark, data_dir)`.

The `*_sql` modules provide equivalent DuckDB SQL, used to verify the results independently.
"""
