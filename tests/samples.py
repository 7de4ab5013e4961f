"""Sample data for hand-computed test cases. All schools, devices and networks are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from schoolsignal.plans.datasets import Datasets
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.schemas import SCHEMAS
from tests.helpers import Row, create_df

COUNTRIES = [
    (1, "Kenya", "KE", "KEN"),
    (2, "Nepal", "NP", "npl "),
    (3, "Fiji", "FJ ", "FJI"),
    (4, "Mongolia", "MN", "MNG"),
]
TIMEZONES = [
    ("KEN", "Kenya", "Africa/Nairobi"),
    ("NPL", "NEPAL", "Asia/Kathmandu"),
    ("FJI", "Fiji", "Pacific/Fiji"),
]


def make_school(
    row_id: int, uid: str | None, country_id: int = 1, **columns: Any
) -> Row:
    country_codes = {country[0]: country[2] for country in COUNTRIES}
    defaults = {"external_id": "007", "school_name": f"School {uid}"}
    keys = {"id": row_id, "school_uid": uid, "country_id": country_id}
    return defaults | keys | {"country_code": country_codes.get(country_id)} | columns


# Local time is UTC+3 at "ke", UTC+5:45 at "np", UTC+12 at "fj" and UTC at "mn".
SCHOOLS = [
    make_school(1, "ke"),
    make_school(2, "np", 2),
    make_school(3, "fj", 3),
    make_school(4, "mn", 4),
    make_school(5, "closed", external_id="008", deleted="2025-01-01"),
]
REFERENCE_TABLES = {
    "schools": SCHOOLS,
    "countries": COUNTRIES,
    "country_timezones": TIMEZONES,
}


def make_transfer_result(elapsed_seconds: Any = 10, size: Any = 50_000) -> dict:
    return {
        "LastClientMeasurement": {"ElapsedTime": elapsed_seconds},
        "LastServerMeasurement": {"TCPInfo": {"BytesAcked": size}},
    }


def results(download: dict | None = None, upload: dict | None = None) -> str:
    return json.dumps(
        {
            "NDTResult.S2C": download or make_transfer_result(),
            "NDTResult.C2S": upload or make_transfer_result(),
        }
    )


def speed_test(
    at: str | None = "2025-10-06 08:00", uid: str | None = "ke", **columns: Any
) -> Row:
    defaults = {
        "test_source": "App",
        "browser_id": "b",
        "download": 20_000.0,
        "results": results(),
    }
    return defaults | {"created_at": at, "school_uid": uid} | columns


def make_ping(
    at: str | None,
    is_connected: bool | None = True,
    uid: str | None = "ke",
    **columns: Any,
) -> Row:
    fields = {
        "checked_at": at,
        "created_at": at,
        "is_connected": is_connected,
        "school_uid": uid,
    }
    return {"browser_id": "b"} | fields | columns


def with_sequential_ids(rows: Iterable[Row], start: int = 1) -> list[Row]:
    """Return the rows with sequential IDs, preserving any existing IDs."""
    return [{"id": row_id} | dict(row) for row_id, row in enumerate(rows, start)]


def create_datasets(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS, **tables: Iterable
) -> Datasets:
    """Create Datasets from the sample reference tables and the given raw tables; all others are empty."""
    datasets = Datasets(spark, "nowhere", settings)
    for name in SCHEMAS:
        rows = (REFERENCE_TABLES | tables).get(name, ())
        datasets.use(
            name,
            create_df(
                spark,
                name,
                with_sequential_ids(rows) if name in _TABLES_WITH_IDS else rows,
            ),
        )
    return datasets


_TABLES_WITH_IDS = ("measurements", "pings")
