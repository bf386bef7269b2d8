"""Scratch tables written to shared storage so that they survive executor loss."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuadra.runtime.files import HadoopPath

# Maps each folder allocated by this process to the ID of the thread that requested it.
_allocated_folders: dict[str, int] = {}


def allocate_scratch_folder(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then uses its warehouse folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/cuadra-{sc.applicationId}/{uuid.uuid4().hex}"
    _allocated_folders[folder] = threading.get_ident()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this process allocated during the block.

    Query results may be backed by these folders, so they must be consumed inside the block.
    """
    existing_folders = set(_allocated_folders)
    try:
        yield
    finally:
        for folder in set(_allocated_folders) - existing_folders:
            _remove_folder(spark, folder)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Unlike a checkpoint, the table has size statistics and supports downstream column pruning.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark)
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized, observation.get["rows"]


def apply_materialized_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result as the input to the next.

    Once a result is materialized, its upstream scratch tables are deleted, so a long job retains
    at most one stage's tables. Stages must therefore not keep references to them for later use.
    """
    spark = rows.sparkSession
    existing_folders = set(_allocated_folders)
    thread_id = threading.get_ident()
    for stage in stages:
        result = stage(rows)
        upstream_folders = [
            path
            for path in set(_allocated_folders) - existing_folders
            if _allocated_folders.get(path) == thread_id
        ]
        rows = materialize(result)
        for folder in upstream_folders:
            _remove_folder(spark, folder)
    return rows


@contextmanager
def temporary_table(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write ``rows`` to a scratch table, yield it as read by ``spark``, and delete it on exit."""
    folder = allocate_scratch_folder(spark)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        _remove_folder(spark, folder)


def _remove_folder(spark: SparkSession, folder: str) -> None:
    del _allocated_folders[folder]
    HadoopPath(spark, folder).remove()
