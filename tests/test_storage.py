"""Tests for scratch storage, output overwrites, commit logs and live tables."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskflow.literals import create_literal_df
from riskflow.session import override_conf
from riskflow.storage import outputs, scratch
from riskflow.storage.catalog import Namespace
from riskflow.storage.commit_log import CommitLog
from riskflow.storage.filesystem import Location
from riskflow.storage.live_table import LiveTable
from tests.compare import assert_rows

COUNTS_SCHEMA = "key int, count bigint"


def make_stub_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    assert (
        scratch.get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert os.path.isdir(scratch.get_checkpoint_dir(make_stub_session("local[2]", {})))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session("yarn", {}))


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3), "test") as df:
        files = [Location(spark, path) for path in df.inputFiles()]
        assert all(
            Location(spark, scratch.get_checkpoint_dir(spark)).contains(file)
            for file in files
        )
        assert df.count() == 3
    assert not any(file.exists() for file in files)


def test_override_conf_restores_original_settings(spark):
    original_conf = spark.conf.getAll
    with override_conf(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.openCostInBytes": "1"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_overwrite_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    outputs.overwrite_parquet(spark.range(5), str(tmp_path / "out"))
    assert_rows(
        outputs.overwrite_parquet(spark.range(1), str(tmp_path / "out")), [(0,)]
    )
    (tmp_path / "notes.txt").write_text("keep")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            outputs.overwrite_parquet(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_overlapping_input_and_output_paths_are_rejected(spark):
    outputs.validate_paths_disjoint(spark, "/data/export", "/data/export_clean")
    for output_path in ("/data", "file:/data/export/", "/data/export/clean"):
        with pytest.raises(ValueError, match="overlaps"):
            outputs.validate_paths_disjoint(spark, "/data/export", output_path)


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    first, second = (CommitLog(Location(spark, str(tmp_path))) for _ in range(2))
    first.add(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        second.add(0, {"by": "second"})
    assert second.entries() == [{"by": "first"}]


def test_set_view_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    namespace = Namespace(spark, "occupied", str(tmp_path))
    spark.range(2).write.saveAsTable("occupied.numbers")
    with pytest.raises(AnalysisException, match="does not support ALTER VIEW"):
        namespace.set_view("numbers", "SELECT 1 AS id")
    assert namespace.read("numbers").count() == 2


def make_counts_table(spark, table_dir, **options):
    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    return LiveTable(spark, str(table_dir), COUNTS_SCHEMA, "key", sum_counts, **options)


def test_upserts_accumulate_skip_replayed_batches_and_clean_up_old_directories(
    spark, tmp_path
):
    table = make_counts_table(spark, tmp_path, retain_seconds=0)
    assert_rows(table.read(), [])
    for batch_id in range(7):
        for _ in range(2):
            table.upsert(
                create_literal_df(
                    spark, [(batch_id, 1), (None, 1), (None, 1)], COUNTS_SCHEMA
                ),
                batch_id,
            )
        assert_rows(
            table.read(),
            [*((key, 1) for key in range(batch_id + 1)), (None, 2 * batch_id + 2)],
        )
        assert len(list(tmp_path.glob("rows-*"))) <= 2


def test_live_table_retains_snapshots_for_open_readers_and_previous_runs(
    spark, tmp_path
):
    original_table = make_counts_table(spark, tmp_path)
    original_table.replace(create_literal_df(spark, [(1, 1)], COUNTS_SCHEMA), 0)
    snapshot_df = original_table.read()
    original_table.replace(create_literal_df(spark, [(1, 2)], COUNTS_SCHEMA), 1)
    make_counts_table(spark, tmp_path, retain_seconds=0).replace(
        create_literal_df(spark, [(1, 3)], COUNTS_SCHEMA), 2
    )
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(original_table.read(), [(1, 3)])
    assert len(list(tmp_path.glob("rows-*"))) == 3
