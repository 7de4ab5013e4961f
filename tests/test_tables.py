"""Tests for table storage and scratch space."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from schoolsignal.sources.files import Folder
from schoolsignal.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
    scratch_scope,
)
from schoolsignal.sources.tables import Table, get_partition_values
from tests.helpers import create_df, values

EDGE_CASE_VALUES = ["Côte d'Ivoire", "a/b=c", "50%, or so", "007", "", None]


def rows(spark, *records):
    return create_df(spark, "place string, n int", records)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(rows(spark, ("a", 1)), {"step": 1})
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS n")
        )
    assert (values(table.read(), "n"), table.notes()) == ([1], {"step": 1})


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("place", "n + 1 AS n"))
    assert (values(snapshot_df, "n"), values(table.read(), "n")) == ([1], [2])
    (superseded_folder,) = table.superseded_folders()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())
    with pytest.raises(FileExistsError):
        table.create(snapshot_df)


def test_partitions_are_replaced_and_dropped_by_value(spark, tmp_path):
    table = Table(spark, tmp_path, "place")
    initial_df = rows(spark, *((place, 1) for place in EDGE_CASE_VALUES))
    table.replace(initial_df)
    assert (
        table.partitions()
        == set(EDGE_CASE_VALUES)
        == set(get_partition_values(initial_df, "place"))
    )
    untouched_files = table.read(["007"]).inputFiles()

    table.replace_partitions(["a/b=c", None, "50%, or so"], rows(spark, ("a/b=c", 2)))
    expected = [("", 1), ("007", 1), ("Côte d'Ivoire", 1), ("a/b=c", 2)]
    assert values(table.read(), "place", "n") == expected
    assert table.read(["007"]).inputFiles() == untouched_files
    assert len(table.superseded_folders()) == 3


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = Table(spark, tmp_path, "place")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark))
    assert table.read().dtypes == [("place", "string"), ("n", "int")]
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="columns"):
        table.append(create_df(spark, "place string, n string"))


def test_only_new_keys_are_appended(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append_new(rows(spark, (None, 1), (None, 1)), ["place", "n"])
    table.append_new(rows(spark, (None, 1), ("", 1)), ["place", "n"])
    assert values(table.read(), "place") == [None, ""]


@pytest.mark.parametrize("partition_by, files", [("place", 2), (None, 1)])
def test_compaction_merges_appends_and_preserves_rows_and_metadata(
    spark, tmp_path, partition_by, files
):
    table = Table(spark, tmp_path, partition_by)
    for n, place in enumerate(["a", "a", "b", "a"]):
        table.append(rows(spark, (place, n)), {"last": n})
    table.compact(max_folders=4)
    assert table.superseded_folders() == []

    Table(spark, tmp_path).compact()
    assert values(table.read(), "n", "place") == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
    ]
    assert (len(table.read().inputFiles()), table.notes()) == (files, {"last": 3})


def test_compacting_small_appends_does_not_rewrite_earlier_large_folder(
    spark, tmp_path
):
    table = Table(spark, tmp_path, "place")
    table.append(rows(spark, *(("a", n) for n in range(10_000))))
    initial_files = set(table.read().inputFiles())
    for n in range(3):
        table.append(rows(spark, ("a", -n)))
    table.compact(max_folders=3)
    assert len(set(table.read().inputFiles()) ^ initial_files) == 1
    assert table.read().count() == 10_003


def test_writer_expires_only_folders_it_superseded_after_grace_period(spark, tmp_path):
    Table(spark, tmp_path, "place").replace(rows(spark, ("a", 1)))
    table = Table(spark, tmp_path, "place")
    table.replace(rows(spark, ("a", 2), ("b", 2)))
    other_run_folders = table.superseded_folders()
    table.replace_partitions(["a"], rows(spark, ("a", 3)))
    table.expire(timedelta(hours=1))
    assert len(table.superseded_folders()) == 2
    table.expire(timedelta(0))
    assert table.superseded_folders() == other_run_folders
    assert values(table.read(), "place", "n") == [("a", 3), ("b", 2)]


def test_second_write_of_same_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert values(materialize_and_clean_up(spark, build_result), "id") == [1, 2]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_scratch_space_requires_shared_storage_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master, applicationId="1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    shared_conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert new_scratch_path(make_fake_session("yarn", shared_conf), "x").startswith(
        "hdfs:///shared/schoolsignal-1/x-"
    )
    assert new_scratch_path(make_fake_session("local[2]", {}), "x")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "x")
