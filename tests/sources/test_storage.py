"""Tests for report folders, stored tables, feeds and scratch space, including state after an interrupted write."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, regexp_extract

from growthmill import workspace
from growthmill.sources import files
from growthmill.sources.commits import listing_once
from growthmill.sources.feeds import replay_table
from growthmill.sources.reports import ReportFolder
from growthmill.sources.stored import AggregateTable, KeyedTable, StoredTable
from growthmill.sources.tables import read_table, table_path
from tests.support import assert_rows, make_df, list_output_tables

SCHEMA = "key string, amount bigint"


def test_report_resumes_without_rebuilding_completed_tables(
    spark, tmp_path, stopped_while_writing
):
    with stopped_while_writing("second"):
        ReportFolder(spark, str(tmp_path), []).write_all(
            first=lambda: spark.range(2), second=lambda: spark.range(3)
        )
    assert list_output_tables(tmp_path) == {"first"}
    tables = ReportFolder(spark, str(tmp_path), []).write_all(
        first=pytest.fail, second=lambda: spark.range(3)
    )
    assert {name: df.count() for name, df in tables.items()} == {
        "first": 2,
        "second": 3,
    }


def test_report_folder_rejects_changed_inputs_or_settings(spark, tmp_path):
    input_path = tmp_path / "input.csv"
    output_dir = str(tmp_path / "out")
    input_path.write_text("a\n")
    ReportFolder(spark, output_dir, [str(input_path)], seed=1)
    with pytest.raises(ValueError, match="other inputs or settings"):
        ReportFolder(spark, output_dir, [str(input_path)], seed=2)
    input_path.write_text("a\n1\n")
    with pytest.raises(ValueError, match="other inputs or settings"):
        ReportFolder(spark, output_dir, [str(input_path)], seed=1)


def test_existing_files_are_not_reused_or_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(ValueError, match="choose a new output folder"):
        ReportFolder(spark, str(tmp_path), [])
    with pytest.raises(FileExistsError):
        files.publish(spark, str(tmp_path / "precious"), spark.range(1).write.parquet)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("precious", "keep")
    ]


def test_stored_table_writes_are_idempotent_and_retain_history(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"), SCHEMA)
    assert_rows(table.read(), [])
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [("a", 1)]), "one")
        table.replace(table.read().withColumn("amount", col("amount") + 1), "two")
        table.append(make_df(spark, SCHEMA, [("b", 5)]), "three")
    assert_rows(table.read(), [("a", 2), ("b", 5)])
    assert_rows(table.read(before="two"), [("a", 1)])
    with pytest.raises(ValueError, match="batch name"):
        table.append(table.read(), "../elsewhere")


def test_interrupted_replace_preserves_previous_version(
    spark, tmp_path, stopped_while_writing
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), "one")
    with stopped_while_writing(".two"):
        table.replace(make_df(spark, SCHEMA, [("b", 2)]), "two")
    assert_rows(table.read(), [("a", 1)])


def test_appends_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, merge_factor=3)
    for i in range(13):
        table.append(make_df(spark, SCHEMA, [("a", i)]), f"batch-{i}")
    assert table.batches() == [f"batch-{i}" for i in range(13)]
    assert_rows(table.read().select("amount"), zip(range(13)))
    assert_rows(table.read(before="batch-10").select("amount"), zip(range(10)))
    commit_sizes_df = (
        table.read()
        .groupBy(regexp_extract(input_file_name(), "commit=[^/]*", 0))
        .count()
    )
    assert_rows(commit_sizes_df.select("count"), [(9,), (3,), (1,)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_factor=2)
    batches = [
        [("a", 1), (None, 1), ("b", 1)],
        [("a", None), (None, 2)],
        [("c", 3)],
        [],
        [("b", -1)],
        [("c", 4)],
    ]
    for i, rows in enumerate(batches * 2):
        table.upsert(
            make_df(spark, SCHEMA, rows),
            f"batch-{i % 6}",
            delete_where=col("amount") < 0,
        )
    assert_rows(table.read(), [("a", None), (None, 2), ("c", 4)])
    assert_rows(
        table.read_keys(make_df(spark, "key string", [("b",), (None,)])), [(None, 2)]
    )
    assert_rows(table.read(before="batch-2"), [("a", None), (None, 2), ("b", 1)])
    assert not any("batch-" in path for path in table.read().inputFiles())


def test_accumulate_into_partitioned_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], partition_by=["key"])
    for batch, rows in [
        ("x", [("a", 1), ("b", 1), (None, 1)]),
        *[("y", [("a", 2), (None, 4)])] * 2,
        ("z", []),
    ]:
        table.accumulate(
            make_df(spark, SCHEMA, rows),
            batch,
            lambda df: df.groupBy("key").sum().toDF(*df.columns),
        )
    assert_rows(table.read(), [("a", 3), ("b", 1), (None, 5)])


def test_partial_aggregates_are_combined_on_read_and_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = AggregateTable(spark, str(tmp_path), SCHEMA, sum_by_key, merge_factor=2)
    with listing_once():
        for i in [0, 1, 1, 2, 3, 4]:
            table.upsert(
                make_df(spark, SCHEMA, [("a", i), ("a", 1), (None, 10)]), f"batch-{i}"
            )
    assert_rows(table.read(), [("a", 15), (None, 50)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_replay_delivers_rows_exactly_once_and_copies_only_when_needed(
    spark, awkward_data, tmp_path
):
    cards_df = read_table(spark, awkward_data, "cards")
    multi_file_dir = str(tmp_path / "many files")
    cards_df.repartition(7).write.parquet(table_path(multi_file_dir, "cards"))
    for data_dir, in_place in [(awkward_data, False), (multi_file_dir, True)]:
        feed = replay_table(spark, data_dir, "cards")
        batches = [batch.collect() for batch in feed.batches()]
        assert len(batches) >= 3 and feed.path.startswith(data_dir) == in_place
        assert_rows(cards_df, sum(batches, []))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    outer_scratch_dir = workspace.create_scratch_folder(spark, "kept")
    with workspace.scratch_scope():
        (df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3))]
        )
        assert (
            all(str(tmp_path) in path for path in df.inputFiles())
            and len(list_output_tables(tmp_path)) == 2
        )
    assert (
        files.exists(spark, outer_scratch_dir)
        and len(list_output_tables(tmp_path)) == 1
    )


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert workspace.shared_folder(make_fake_session("local[2]", {})).startswith(
        "file:///"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_folder(make_fake_session(master, {}))
