"""A single namespace for raw tables, intermediate datasets and reporting tables."""

from __future__ import annotations

import copy
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.plans.definitions import DEFINITIONS, get_upstream_tables
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.inputs import InputReader


class Datasets:
    """Resolve datasets by name, computing them from raw input.

    For example, ``Datasets(spark, input_dir)["measurement_data"]`` builds that table. After a
    dataset is overridden with ``use``, downstream datasets read the override instead of computing it.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.inputs = InputReader(spark, input_dir)
        self.settings = settings
        self._given: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # Memoize so that shared dependencies are built once, avoiding repeated materialization.
        @cache
        def build(name: str) -> DataFrame:
            if name in self._given:
                return self._given[name]
            if name not in DEFINITIONS:
                return self.inputs[name]
            definition = DEFINITIONS[name]
            if definition.stands_in_for in self._given:
                return self._given[definition.stands_in_for]
            if definition.in_one_pass and get_upstream_tables(name).isdisjoint(
                self._given
            ):
                return build(definition.in_one_pass)
            options = {
                field: getattr(self.settings, field) for field in definition.settings
            }
            return definition.operator(*map(build, definition.reads), **options)

        return build(name)

    def use(self, name: str, df: DataFrame) -> None:
        """Override the dataset ``name`` with ``df``, typically read from a stored table."""
        self._given[name] = df

    def copy(self) -> Datasets:
        """Return a shallow copy whose overrides can be changed without affecting this instance."""
        clone = copy.copy(self)
        clone._given = dict(self._given)
        return clone
