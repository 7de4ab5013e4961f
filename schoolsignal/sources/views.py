"""Spark SQL views over stored tables, for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import SparkSession

from schoolsignal.session import configure
from schoolsignal.sources.files import Folder
from schoolsignal.sources.tables import Table


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register each table in ``folder`` as a temporary view and return the view names.

    Each view is a snapshot of its table at the time of the call. Call again after a refresh.
    """
    configure(spark)
    view_names = []
    for name in Folder(spark, str(folder)).names():
        table = Table(spark, f"{folder}/{name}")
        if name.isidentifier() and table.exists():
            table.read().createOrReplaceTempView(name)
            view_names.append(name)
    return view_names
