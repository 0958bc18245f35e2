"""Tests for atomic dataset commits and scratch storage in the shared checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tenderlens.session import sql_settings
from tenderlens.sources import catalog, scratch
from tenderlens.sources.datasets import (
    Dataset,
    KeyedDataset,
    last_write_wins,
    list_superseded_folders,
)
from tests.comparing import assert_rows
from tests.samples import make_df
from tests.stops import stop_before_commit, stop_before_move

ROW_SCHEMA = "name string, day date"
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


@pytest.fixture
def output(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "output"), ROW_SCHEMA, partition_by="day")


def test_unwritten_or_emptied_dataset_reads_as_empty(spark, output):
    assert not output.is_written()
    assert_rows(output.read(), [])
    output.replace(make_df(spark, [("a", MAY)], ROW_SCHEMA))
    output.replace(make_df(spark, [], ROW_SCHEMA))
    assert_rows(output.read(), [])


def test_append_is_atomic_and_idempotent_per_label(spark, output):
    output.replace(make_df(spark, [("a", MAY)], ROW_SCHEMA))
    with stop_before_commit("output"):
        output.append(make_df(spark, [("b", None)], ROW_SCHEMA), "load")
    assert_rows(output.read(), [("a", MAY)])

    for _ in range(2):
        output.append(make_df(spark, [("b", None)], ROW_SCHEMA), "load")
    assert_rows(output.read(), [("a", MAY), ("b", None)])
    assert len(list_superseded_folders(spark, output.root)) == 1


def test_replace_moves_superseded_commits_without_deleting_files(
    spark, output, tmp_path
):
    first_commit = output.replace(make_df(spark, [("a", MAY)], ROW_SCHEMA), "monday")
    (tmp_path / "output/_notes.txt").write_text("somebody else's")
    output.replace(make_df(spark, [("b", JUNE)], ROW_SCHEMA))
    assert (
        output.replace(make_df(spark, [("a", MAY)], ROW_SCHEMA), "monday")
        == first_commit
    )
    for df in (output.read(), spark.read.parquet(output.root).drop("commit")):
        assert_rows(df, [("b", JUNE)])
    assert_rows(output.read_commit(first_commit), [("a", MAY)])
    assert list_superseded_folders(spark, output.root) == [
        f"{output.root}.superseded/commit={first_commit.name}"
    ]
    assert (tmp_path / "output/_notes.txt").exists()


def test_failed_cleanup_keeps_reads_consistent_and_completes_on_rerun(spark, output):
    output.replace(make_df(spark, [("a", MAY), ("b", JUNE)], ROW_SCHEMA))
    with stop_before_move("output.superseded"):
        output.replace_dates(make_df(spark, [("c", MAY)], ROW_SCHEMA), [MAY], "patch")
    assert_rows(output.read(), [("c", MAY), ("b", JUNE)])
    output.replace_dates(make_df(spark, [("c", MAY)], ROW_SCHEMA), [MAY], "patch")
    assert_rows(
        spark.read.parquet(output.root).drop("commit"), [("c", MAY), ("b", JUNE)]
    )


def test_replace_dates_preserves_other_partitions_in_dataset_and_catalog(
    spark, output, database, tmp_path
):
    output.replace(make_df(spark, [("a", MAY), ("b", JUNE), ("c", None)], ROW_SCHEMA))
    output.replace_dates(make_df(spark, [("d", MAY)], ROW_SCHEMA), [MAY])
    assert_rows(output.read(), [("d", MAY), ("b", JUNE), ("c", None)])

    output.replace_dates(make_df(spark, [], ROW_SCHEMA), [JUNE, None])
    catalog.create_database(spark, database, str(tmp_path / "database"))
    assert_rows(
        spark.table(catalog.register_layer(output, database, "output")), [("d", MAY)]
    )


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedDataset(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        last_write_wins("name"),
        sort_by=["name"],
        compact_after=2,
    )
    batches = [[("a", MAY), ("b", MAY)], [("a", JUNE)], [("c", None)], [("b", None)]]
    for batch_id in (0, 1, 2, 3, 0):
        table.upsert(make_df(spark, batches[batch_id], ROW_SCHEMA), f"step-{batch_id}")
    assert_rows(table.read(), [("a", JUNE), ("b", None), ("c", None)])
    assert len(table.live_commits()) <= 2


def test_small_upserts_do_not_rewrite_large_base_commit(spark, tmp_path):
    table = KeyedDataset(
        spark,
        str(tmp_path / "table"),
        "id long, step int",
        last_write_wins("id"),
        compact_after=4,
    )
    base_commit = table.upsert(spark.range(100_000).selectExpr("id", "-1 AS step"))
    for step in range(30):
        update_df = spark.range(1, numPartitions=1).selectExpr(
            f"{step % 3}L AS id", f"{step} AS step"
        )
        table.upsert(update_df, f"step-{step}")
    assert table.live_commits()[0] == base_commit
    assert len(list(tmp_path.glob("table/_commits/*"))) < 10
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 100_100
    )
    assert_rows(table.read().filter("step >= 0"), [(0, 27), (1, 28), (2, 29)])


def test_overlapping_sql_settings_restore_original_config(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    session = spark.newSession()
    first_context, second_context = (
        sql_settings(session, {config_key: size}) for size in ("1k", "2k")
    )
    first_context.__enter__()
    second_context.__enter__()
    first_context.__exit__(None, None, None)
    assert session.conf.get(config_key) == "2k"
    second_context.__exit__(None, None, None)
    assert session.conf.get(config_key, None) is None


def test_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        output.append(make_df(spark, [], ROW_SCHEMA), "../elsewhere")


def test_register_layer_does_not_drop_managed_table(spark, output, database, tmp_path):
    catalog.create_database(spark, database, str(tmp_path / "database"))
    make_df(spark, [("kept", MAY)], ROW_SCHEMA).write.saveAsTable(
        f"{database}.output_files"
    )
    with pytest.raises(ValueError, match="left alone"):
        catalog.register_layer(output, database, "output")
    assert_rows(spark.table(f"{database}.output_files"), [("kept", MAY)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
