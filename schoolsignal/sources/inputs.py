"""Read and validate the raw tables in an input directory.

A table is either ``<data_dir>/<name>.parquet`` (a file or a directory of files) or a ``Table`` at
``<data_dir>/<name>``, as written by the loaders in this package.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.parallel import parallel_map
from schoolsignal.session import configure
from schoolsignal.sources.files import Folder
from schoolsignal.sources.schemas import SCHEMAS, to_ddl
from schoolsignal.sources.tables import Table


class SchemaError(ValueError):
    """Raised when an input table or declared column is missing, or a column has the wrong type."""


class InputReader:
    """Reads raw tables with their declared schemas: ``InputReader(spark, data_dir)["pings"]``.

    Each table's files are listed once, so all DataFrames built from one instance see the same snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.folder = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def check(self, table_names: Iterable[str]) -> None:
        """Raise a ``SchemaError`` listing any missing tables, missing columns and type mismatches.

        Without this check, a declared column that is missing would silently be read as null.
        """
        errors_per_table = parallel_map(self.spark, self._problems, sorted(table_names))
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaError(f"Unusable input in {self.folder}: {'; '.join(errors)}")

    def _open(self, name: str) -> DataFrame:
        if self._is_plain(name):
            return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
                self._plain_path(name)
            )
        if not self._table(name).exists():
            raise SchemaError(
                f"Unusable input in {self.folder}: table {name} is missing"
            )
        return self._table(name).read().select(*SCHEMAS[name])

    def _problems(self, name: str) -> list[str]:
        if self._is_plain(name):
            actual_types = dict(self.spark.read.parquet(self._plain_path(name)).dtypes)
        elif self._table(name).exists():
            actual_types = dict(self._table(name).read().dtypes)
        else:
            return [f"table {name} is missing"]
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]

    def _plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _is_plain(self, name: str) -> bool:
        return Folder(self.spark, self._plain_path(name)).exists()

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")
