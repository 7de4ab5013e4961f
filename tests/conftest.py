"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from schoolsignal import build_session
from schoolsignal.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.helpers")

# Non-nullable columns other than ``id``, and the tables that may contain duplicate rows.
NON_NULL_COLUMNS = {
    "school_status": ["cadence"],
    "school_master": ["school_uid", "iso3_code"],
    "school_lists": ["list_name"],
    "qos": ["iso3_code"],
    "qos_raw": ["iso3_code"],
    "master_history": list(SCHEMAS["master_history"]),
}
TABLES_ALLOWING_DUPLICATES = (
    "pings",
    "registrations",
    "school_lists",
    "qos",
    "qos_raw",
    "country_timezones",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the medium sample with injected nulls and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        row_indices = np.arange(table.num_rows)
        # Apply the same null mask to rows that share an ID, so that they remain exact duplicates.
        ids = table["id"].to_numpy() if "id" in table.column_names else row_indices
        id_indices = np.unique(ids, return_inverse=True)[1]
        for index, column in enumerate(table.column_names):
            if column != "id" and column not in NON_NULL_COLUMNS.get(name, ()):
                masked_indices = pa.array(
                    row_indices, mask=rng.random(len(ids))[id_indices] < 0.02
                )
                table = table.set_column(
                    index, column, table[column].take(masked_indices)
                )
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(table.num_rows) < 0.05)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
