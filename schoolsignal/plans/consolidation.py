"""Consolidate per-country master tables with differing schemas into a single table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from schoolsignal.operators.master import field_completeness
from schoolsignal.parallel import parallel_map
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import get_output_table
from schoolsignal.sources.files import Folder
from schoolsignal.sources.schemas import SCHEMAS, to_ddl


def consolidate_masters(
    datasets: Datasets,
    masters_dir: str,
    output_dir: str,
    extra_columns: Mapping[str, str],
) -> DataFrame:
    """Write ``school_master_enriched`` for all countries and return a field completeness report.

    Args:
        datasets: Provides the countries and master history tables.
        masters_dir: Directory with one Parquet table per country. Missing columns are read as null.
        output_dir: Directory for the reporting tables.
        extra_columns: Name and SQL type of each column to keep in addition to the standard schema.
    """
    schema = SCHEMAS["school_master"] | dict(extra_columns)
    masters = _read_masters(datasets.spark, masters_dir, schema)
    datasets = datasets.copy()
    datasets.use("school_master", masters.drop("delivered"))
    table = get_output_table(datasets.spark, output_dir, "school_master_enriched")
    table.replace(datasets["school_master_enriched"])
    return field_completeness(table.read(), masters, list(schema))


def _read_masters(
    spark: SparkSession, masters_dir: str, schema: Mapping[str, str]
) -> DataFrame:
    """Union all master tables, listing each row's source columns in ``delivered``.

    Tables with identical columns are read in a single scan.
    """
    paths = [
        f"{masters_dir}/{name}"
        for name in Folder(spark, str(masters_dir)).names("[^_.]*")
    ]
    column_lists = parallel_map(
        spark, lambda path: spark.read.parquet(path).columns, paths
    )
    paths_by_columns = defaultdict(list)
    for path, cols in zip(paths, column_lists, strict=True):
        paths_by_columns[tuple(cols)].append(path)
    scans = (
        spark.read.schema(to_ddl(schema))
        .parquet(*group)
        .withColumn("delivered", lit(list(cols)))
        for cols, group in (paths_by_columns or {tuple(schema): []}).items()
    )
    return reduce(DataFrame.unionByName, scans)
