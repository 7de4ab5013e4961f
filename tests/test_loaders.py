"""Tests for the export, feed, commit log and database loaders. Invalid inputs are intentional."""

import json
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from schoolsignal.sources.commit_log import load_commit_logs
from schoolsignal.sources.exports import load_measurement_exports, get_load_outcomes
from schoolsignal.sources.feeds import FILE_SCHEMA, get_feed_tables, load_provider_feeds
from schoolsignal.sources.inputs import InputReader
from schoolsignal.sources.scratch import new_scratch_path
from schoolsignal.sources.tables import Table
from tests.helpers import collect_sorted_values, utc, values
from tests.samples import with_sequential_ids, make_school

SPECIAL_CHARS_TEXT = ' багш said "hi",\r\nthen \\N '


def test_exports_are_loaded_or_quarantined_once(spark, tmp_path):
    valid_record = {"test_source": "App", "created_at": "2025-10-06T08:00:00.000001Z"}
    records = with_sequential_ids(
        [
            valid_record | {"notes": SPECIAL_CHARS_TEXT, "results": "null"},
            valid_record | {"notes": "", "download": 0.0},
            {"download": -1.0},
            {"test_source": "MLab", "upload": -1.0},
            valid_record | {"upload": -1.0, "results": ""},
            valid_record | {"wifi_connections": "[] []"},
            valid_record | {"download": "fast"},
            valid_record | {"id": None},
        ]
    )
    json_lines = "\n".join([*map(json.dumps, records), '{"id": 9, "test_sou'])
    for filename in ("first.json", "renamed.json"):
        (tmp_path / filename).write_text(json_lines)
        load_measurement_exports(spark, tmp_path / filename, tmp_path / "lake")

    outcomes_df = get_load_outcomes(spark, tmp_path / "lake")
    assert values(outcomes_df.filter("id < 9"), "id", "reject_reason") == [
        (1, None),
        (2, None),
        (3, "unknown source"),
        (4, "missing time"),
        (5, "negative speed"),
        (6, "malformed payload"),
        (7, "unreadable line"),
    ]
    assert outcomes_df.count() == 9
    assert outcomes_df.filter("source_file LIKE '%/first.json'").count() == 7
    loaded_df = InputReader(spark, tmp_path / "lake")["measurements"]
    assert collect_sorted_values(loaded_df, "id", "notes", "created_at") == [
        (SPECIAL_CHARS_TEXT, utc("2025-10-06 08:00:00.000001")),
        ("", utc("2025-10-06 08:00:00.000001")),
    ]


def write_provider_file(directory, *lines, header=tuple(FILE_SCHEMA)):
    """Write a provider CSV. Each line supplies the first six columns; the rest are left empty."""
    directory.mkdir(parents=True, exist_ok=True)
    padding = "," * (len(FILE_SCHEMA) - 6)
    text = "\n".join([",".join(header), *(line + padding for line in lines)])
    (directory / f"{uuid.uuid4().hex}.csv").write_bytes(text.encode())


def test_redelivered_feed_rows_are_deduplicated(spark, tmp_path):
    feed_dir = tmp_path / "files"
    lake_dir = tmp_path / "lake"
    quoted_field = '"' + SPECIAL_CHARS_TEXT.replace('"', '""') + '"'
    plain_line = "a,,p,2025-10-06,,3"
    write_provider_file(
        feed_dir / "KEN",
        plain_line,
        plain_line,
        'a,"",p,2025-10-06,,3',
        f"b,{quoted_field},p,2025-10-07,,",
    )
    write_provider_file(
        feed_dir / "iso3_code=TUV",
        ",,p,2025-10-06,,1",
        "a,,p,,,1",
        "a,,p,2025-10-06,,many",
    )
    columns = (
        "delivered_rows",
        "rejected_rows",
        "repeated_rows",
        "stored_rows",
        "samples",
    )
    for _ in range(2):
        report_df = load_provider_feeds(spark, feed_dir, lake_dir)
        assert collect_sorted_values(report_df, "iso3_code", *columns) == [
            (4, 0, 1, 3, 6),
            (3, 3, 0, 0, None),
        ]
    feed_table, quarantine_table = get_feed_tables(spark, lake_dir)
    assert values(feed_table.read(["KEN"]), "school_id_govt") == [
        None,
        "",
        SPECIAL_CHARS_TEXT,
    ]
    reasons = values(quarantine_table.read(), "reject_reason")
    assert reasons == ["missing date", "missing school", "unreadable line"]


def test_feed_load_infers_country_from_top_directory_and_removes_staged_data(
    spark, tmp_path
):
    feed_dir = tmp_path / "feeds 100%"
    for subdir in ("BRA/2025-11", "BRA", "KEN/late/again", "."):
        write_provider_file(feed_dir / subdir, f"{subdir},,p,2025-10-06,,3")
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.glob("step-*"))
    report_df = load_provider_feeds(spark, feed_dir, tmp_path / "lake")
    outcomes = values(report_df, "iso3_code", "rejected_rows", "stored_rows")
    assert outcomes == [(None, 1, 0), ("BRA", 0, 2), ("KEN", 0, 1)]
    (remaining_path,) = set(scratch_dir.glob("step-*")) - existing_paths
    assert remaining_path.name in report_df.inputFiles()[0]


def test_feed_load_fails_on_header_mismatch(spark, tmp_path):
    write_provider_file(
        tmp_path / "files" / "KEN", "a,,p,2025-10-06,,3", header=sorted(FILE_SCHEMA)
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_provider_feeds(spark, tmp_path / "files", tmp_path / "lake")
    assert not (tmp_path / "lake").exists()


def test_loads_master_history_from_commit_logs(spark, tmp_path):
    for country, version in [("ken", 0), ("ken", 12), ("npl", 3)]:
        log_dir = tmp_path / country / "_delta_log"
        log_dir.mkdir(parents=True, exist_ok=True)
        actions = [
            {"commitInfo": {"timestamp": 1000 * version}},
            {"add": {"path": "part-0"}},
        ]
        (log_dir / f"{version:020}.json").write_text(
            "\n".join(map(json.dumps, actions))
        )
        (log_dir / f"{version:020}.crc").write_text("{}")
    assert load_commit_logs(spark, tmp_path / "none", tmp_path / "lake").isEmpty()
    commits_df = load_commit_logs(spark, tmp_path, tmp_path / "lake")
    assert values(
        commits_df, "country_code", "commit_version", "second(committed_at)"
    ) == [
        ("ken", 0, 0),
        ("ken", 12, 12),
        ("npl", 3, 3),
    ]


@pytest.fixture
def url(spark):
    """Create an empty in-memory Derby database in Spark's JVM and return its JDBC URL."""
    java = spark._jvm.java
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    java.sql.DriverManager.getConnection(f"{jdbc_url};create=true").close()
    return jdbc_url


def insert(url, table_name, df):
    select_exprs = [
        f"{f'to_json({column})' if dtype.startswith('array') else column} AS {column.upper()}"
        for column, dtype in df.dtypes
    ]
    df.selectExpr(*select_exprs).write.jdbc(url, table_name, mode="append")
