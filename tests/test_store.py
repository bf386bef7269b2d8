"""Test that publishing is atomic and idempotent, and leaves existing data intact."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cuadra import PublishRefused
from cuadra.runtime.scratch import (
    apply_materialized_stages,
    materialize,
    allocate_scratch_folder,
    scratch_scope,
    temporary_table,
)
from tests.building import collect_sorted_rows, table


def publish(target, **row_counts):
    with target.release() as release:
        for name, row_count in row_counts.items():
            release.replace(name, target.spark.range(row_count))
    return release


def test_release_publishes_tables_atomically_on_exit(spark, target):
    publish(target, detail=1, summary=1, untouched=7)
    with target.release() as release:
        release.replace("detail", spark.range(2))
        assert target.read("detail").count() == 1
        release.replace("summary", spark.range(2))
    assert [
        target.read(name).count() for name in ("detail", "summary", "untouched")
    ] == [2, 2, 7]


def test_failed_write_rolls_back_without_orphan_files(spark, target):
    publish(target, detail=1, summary=1)
    paths_before = set(Path(target.path).rglob("*"))
    with pytest.raises(PySparkException), target.release() as release:
        release.replace("detail", spark.range(5))
        release.replace(
            "summary", spark.range(5).filter(F.raise_error("failed task").isNull())
        )
    assert target.read("detail").count() == 1
    assert set(Path(target.path).rglob("*")) == paths_before


def test_refused_release_is_readable_but_unpublished(spark, target):
    publish(target, detail=1)
    with pytest.raises(PublishRefused) as exc_info, target.release() as release:
        release.replace("detail", spark.range(5))
        raise PublishRefused(release, "Too many rows", rows=5)
    assert (
        target.read("detail").count(),
        exc_info.value.draft.read("detail").count(),
    ) == (1, 5)


def test_second_concurrent_commit_fails(spark, target):
    with pytest.raises(FileExistsError), target.release() as stale_release:
        stale_release.replace("detail", spark.range(5))
        publish(target, detail=1)
    assert target.read("detail").count() == 1


def test_reader_keeps_snapshot_and_unused_folders_are_listed_not_deleted(target):
    first_release = publish(target, detail=1)
    snapshot_df = target.read("detail")
    publish(target, detail=2)
    assert snapshot_df.count() == 1
    assert target.unused_folders() == [
        str(Path(first_release.folders("detail")[0]).parent)
    ]


def test_append_is_idempotent_per_run_id(spark, target):
    for run_id in ("monday", "monday", "tuesday"):
        assert target.append_once("log", spark.range(3), run_id) == {
            "log": {"row_count": 3}
        }
    assert target.read("log").count() == 6
    with pytest.raises(ValueError, match="other"):
        target.append_once("log", spark.range(3).toDF("other"), "wednesday")


def test_compaction_preserves_rows_and_run_markers(spark, target):
    for run_id in ("monday", "tuesday"):
        target.append_once("log", spark.range(2), run_id)
    target.compact()
    target.append_once("log", spark.range(2), "monday")
    assert len(target.current().folders("log")) == 1
    assert collect_sorted_rows(target.read("log")) == [(0,), (0,), (1,), (1,)]


def test_compaction_leaves_one_folder_per_partition(spark, target):
    for _ in range(2):
        with target.release() as release:
            release.replace_parts(
                "log", spark.range(3), F.expr("string(id % 2)"), parts=None
            )
    target.compact()
    assert len(target.current().folders("log")) == 2
    assert collect_sorted_rows(
        target.current().read_parts("log", {"1"}, spark.range(0))
    ) == [(1,), (1,)]
    assert (
        collect_sorted_rows(target.current().read_parts("log", {"7"}, spark.range(0)))
        == []
    )


def test_split_writes_both_tables_even_if_one_is_empty(spark, target):
    df = table(spark, "amount int, fault string", [(1, None), (2, None), (40, "BAD")])
    with target.release() as release:
        release.split(df, "fault", "good", "bad", total="amount")
        release.split(df.filter("fault IS NULL"), "fault", "all_good", "none_bad")
    assert collect_sorted_rows(target.read("good")) == [(1,), (2,)]
    assert collect_sorted_rows(target.read("bad")) == [(40, "BAD")]
    assert collect_sorted_rows(target.read("none_bad")) == []
    assert release.figures["good"] == {"row_count": 2, "total": 3}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with temporary_table(spark.range(3), spark) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not file.exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_to_file(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(3))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_stage_cleanup_preserves_final_result_and_tables_from_other_threads(spark):
    def double_ids(df):
        stage_dfs.extend([df, materialize(df.selectExpr("id * 2 AS id"))])
        with ThreadPoolExecutor() as executor:
            other_thread_dfs.append(
                executor.submit(materialize, spark.range(1)).result()
            )
        return stage_dfs[-1]

    def input_file_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    stage_dfs, other_thread_dfs = [], []
    assert collect_sorted_rows(
        apply_materialized_stages(materialize(spark.range(2)), [double_ids, double_ids])
    ) == [(0,), (4,)]
    assert [*map(input_file_exists, stage_dfs + other_thread_dfs)] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_uses_warehouse_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, applicationId="a"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    assert allocate_scratch_folder(session).startswith("/tables/cuadra-a/")
