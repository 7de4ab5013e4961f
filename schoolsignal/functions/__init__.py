"""Column expressions shared by the operators.

Like ``pyspark.sql.functions``, these helpers take columns or column names and return a column.
"""
