"""Spark ML models trained on features aggregated with Spark SQL."""
