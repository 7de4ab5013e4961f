"""Predefined queries over a directory of raw tables, each called as ``query(spark, data_dir)``.

Queries that accept ``output_dir`` write their result there, overwriting any existing table, and
return the stored rows; the default is a new scratch directory. The ``.sql`` file alongside a
query contains the equivalent DuckDB SQL; see ``load_sql``.
"""
