"""Atomic publishing of a job's output tables.

A run writes plain Parquet to a new directory under the target, then commits a small numbered
manifest that lists the directories of every table. Readers use the highest-numbered manifest, so
they see the previous snapshot unchanged until the commit::

    target/_releases/0000000002.json
    target/run-0000000001-<id>/fines/part-*.parquet      superseded
    target/run-0000000002-<id>/fines/part-*.parquet

An incrementally updated table has one directory per partition, such as a month or a key range,
and a run overwrites only the affected partitions.

Published files are never modified or deleted, so long-running readers are safe;
:meth:`Store.unused_folders` lists the directories eligible for cleanup. A target supports only one
writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadra.functions.columns import ColumnOrName, as_column
from cuadra.operators.totals import Metrics, observe_totals
from cuadra.runtime.files import HadoopPath
from cuadra.runtime.scratch import allocate_scratch_folder
from cuadra.sources.literal import literal_table

_PARTITION_COLUMN = "table_part"


class PublishRefused(RuntimeError):
    """Raised when a job's validation fails. The previously published tables remain current.

    ``figures`` holds the diagnostic metrics, and ``draft`` the unpublished tables for inspection.
    """

    def __init__(self, draft: "Snapshot", reason: str, **metrics: Any) -> None:
        super().__init__(f"{reason}: {metrics}")
        self.draft = draft
        self.reason = reason
        self.figures = metrics


class Snapshot:
    """The tables of a target as of one release.

    ``marks`` holds metadata committed with the tables, such as "batch 7 is included",
    which lets a restarted job skip completed work.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        manifest_name = HadoopPath(spark, f"{path}/_releases/*.json").last_match()
        manifest_json = (
            HadoopPath(spark, f"{path}/_releases/{manifest_name}").read_text()
            if manifest_name
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.number: int = manifest.get("number", 0)
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.is_published = True

    def folders(self, table: str) -> list[str]:
        """Return the data directories of a table or export."""
        if table not in self.tables:
            raise LookupError(f"No table {table!r} is published in {self.path}.")
        return [f"{self.path}/{folder}" for folder in self.tables[table]["folders"]]

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table, or the lines of a text export."""
        folders = self.folders(table)
        if "schema" not in self.tables[table]:
            return self._spark.read.text(folders).toDF("text_line")
        return self._parquet(table, folders)

    def read_or_empty(self, table: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it is absent."""
        return self.read(table) if table in self.tables else like.limit(0)

    def read_parts(
        self, table: str, parts: Collection[str], like: DataFrame
    ) -> DataFrame:
        """Like :meth:`read_or_empty`, but pruned to the given partitions.

        Unpartitioned directories are always read because they may contain rows of any partition.
        """
        if table not in self.tables:
            return like.limit(0)
        return self._parquet(
            table, [f for f in self.folders(table) if _may_contain_partitions(f, parts)]
        )

    def stamp_of(self, table: str) -> str | None:
        """Return the stamp from the table's last write, if any. See :meth:`Store.stamped`."""
        return self.tables.get(table, {}).get("stamp")

    def _parquet(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"]).toNullable()
        if not folders:
            return literal_table(self._spark, schema.toDDL(), [])
        return self._spark.read.schema(schema).parquet(*folders)


class Release(Snapshot):
    """The next snapshot, staged for publishing. Unmodified tables carry over.

    ``figures`` holds per-table write metrics: the ``row_count`` written by this release and any
    requested totals. They are observed during the write and need no extra pass over the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, stamp: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.number += 1
        self.is_published = False
        self._stamp = stamp
        self.figures: dict[str, Metrics] = {}
        self._run = f"run-{self.number:010d}-{uuid.uuid4().hex}"

    def replace(self, table: str, df: DataFrame, **totals: ColumnOrName) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from the written files."""
        return self._write(table, df, totals, append=False)

    def append(self, table: str, df: DataFrame, **totals: ColumnOrName) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        return self._write(table, df, totals, append=True)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        parts: Collection[str] | None,
    ) -> None:
        """Replace the rows that :meth:`read_parts` returns for ``parts`` with ``df``.

        If ``parts`` is None, the rows are appended. ``partition_expr`` gives each row's partition
        value, which must contain only letters, digits and hyphens.
        """
        folder = f"{self._run}/{table}"
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{folder}")
        new_partitions = HadoopPath(
            self._spark, f"{self.path}/{folder}/{_PARTITION_COLUMN}=*"
        ).matches()
        existing_folders = self.tables.get(table, {}).get("folders", [])
        retained_folders = [
            name
            for name in existing_folders
            if parts is None or not _may_contain_partitions(name, parts)
        ]
        self._list(
            table,
            retained_folders,
            [f"{folder}/{name}" for name in new_partitions],
            df.schema,
        )

    def split(
        self,
        df: DataFrame,
        error_column: str,
        valid_table: str,
        quarantine_table: str,
        *,
        append: bool = False,
        evidence: Collection[str] = (),
        **totals: ColumnOrName,
    ) -> tuple[DataFrame, DataFrame]:
        """Write valid rows (null ``error_column``) and invalid rows to two tables in one pass.

        Only the quarantine table keeps ``error_column`` and the ``evidence`` columns, and only
        valid rows count toward the totals. Returns the valid and quarantined rows as written.
        """
        output_path = f"{self.path}/{self._run}/{valid_table}"
        is_valid = F.col(error_column).isNull()
        valid_totals = {
            name: F.when(is_valid, as_column(value)) for name, value in totals.items()
        }
        df, observation = observe_totals(
            df, faulty=(~is_valid).cast("int"), **valid_totals
        )
        evidence_cols = {
            c: F.when(~is_valid, F.col(c)) for c in evidence if c in df.columns
        }
        flagged_df = df.withColumns(evidence_cols | {"accepted": is_valid})
        flagged_df.write.partitionBy("accepted").parquet(output_path)
        for partition_value in ("true", "false"):
            HadoopPath(
                self._spark, f"{output_path}/accepted={partition_value}"
            ).make_folder()
        metrics = dict(observation.get)
        invalid_count = metrics.pop("faulty")
        self.figures[valid_table] = {
            **metrics,
            "row_count": metrics["row_count"] - invalid_count,
        }
        self.figures[quarantine_table] = {"row_count": invalid_count}
        valid_schema = df.drop(error_column, *evidence).schema
        return (
            self._enter(
                valid_table, f"{valid_table}/accepted=true", valid_schema, append
            ),
            self._enter(
                quarantine_table, f"{valid_table}/accepted=false", df.schema, append
            ),
        )

    def new_folder(self, name: str, schema: StructType | None = None) -> str:
        """Point ``name`` at a new directory and return its path for the caller to write to.

        Pass ``schema`` if the output is Parquet.
        """
        self.tables[name] = {"folders": [f"{self._run}/{name}"]}
        if schema is not None:
            self.tables[name]["schema"] = schema.jsonValue()
        return f"{self.path}/{self._run}/{name}"

    def publish(self) -> None:
        """Commit the manifest, making all writes visible. Fails if another run committed first."""
        manifest = {"number": self.number, "tables": self.tables, "marks": self.marks}
        manifest_path = HadoopPath(
            self._spark, f"{self.path}/_releases/{self.number:010d}.json"
        )
        manifest_path.create_text(json.dumps(manifest))
        self.is_published = True

    def discard(self) -> None:
        """Delete this release's unpublished run directory."""
        HadoopPath(self._spark, f"{self.path}/{self._run}").remove()

    def _write(
        self,
        table: str,
        df: DataFrame,
        totals: Mapping[str, ColumnOrName],
        append: bool,
    ) -> DataFrame:
        df, observation = observe_totals(df, **totals)
        df.write.parquet(f"{self.path}/{self._run}/{table}")
        self.figures[table] = observation.get
        return self._enter(table, table, df.schema, append)

    def _enter(
        self, table: str, folder: str, schema: StructType, append: bool
    ) -> DataFrame:
        retained_folders = (
            self.tables[table]["folders"] if append and table in self.tables else []
        )
        self._list(table, retained_folders, [f"{self._run}/{folder}"], schema)
        return self._spark.read.schema(schema).parquet(
            f"{self.path}/{self._run}/{folder}"
        )

    def _list(
        self,
        table: str,
        retained_folders: list[str],
        new_folders: list[str],
        schema: StructType,
    ) -> None:
        if retained_folders:
            existing_schema = StructType.fromJson(self.tables[table]["schema"])
            if existing_schema.simpleString() != schema.simpleString():
                raise ValueError(
                    f"{table} is {existing_schema.simpleString()}, not {schema.simpleString()}"
                )
        entry = {
            "folders": retained_folders + new_folders,
            "schema": schema.jsonValue(),
            "stamp": self._stamp,
        }
        self.tables[table] = entry


class Store:
    """A versioned table store in a job's target directory."""

    def __init__(
        self, spark: SparkSession, path: str, stamp: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._stamp = stamp

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch space for a one-off run."""
        return cls(spark, allocate_scratch_folder(spark))

    def child(self, name: str) -> "Store":
        """Return an independent store in a subdirectory of this one."""
        return Store(self.spark, f"{self.path}/{name}")

    def children(self) -> dict[str, "Store"]:
        """Return the child stores, keyed by name."""
        names = HadoopPath(self.spark, f"{self.path}/*").matches()
        return {
            name: self.child(name)
            for name in names
            if not name.startswith(("run-", "_"))
        }

    def stamped(self, stamp: str) -> "Store":
        """Return a handle to this store that tags each table it writes with ``stamp``.

        The tag lasts until the table is next modified.
        """
        return Store(self.spark, self.path, stamp)

    def current(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.path)

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.current().read(table)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Atomically publish all writes in the ``with`` block on exit, or none if it raises."""
        release = Release(self.spark, self.path, self._stamp)
        try:
            yield release
        except Exception as exc:
            if not isinstance(exc, PublishRefused):
                release.discard()
            raise
        release.publish()

    def append_once(self, table: str, df: DataFrame, run_id: str) -> Metrics:
        """Append ``df`` idempotently per ``run_id`` and return metrics with the row count."""
        idempotency_key = f"{table} {run_id}"
        if idempotency_key not in self.current().marks:
            with self.release() as release:
                release.append(table, df)
                release.marks[idempotency_key] = release.figures
        return self.current().marks[idempotency_key]

    def compact(self) -> Metrics:
        """Compact each table fragmented by appends into one directory, or one per partition."""
        partition_expr = F.regexp_extract(
            F.input_file_name(), f"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
        )
        with self.release() as release:
            for table in list(release.tables):
                partitions = [
                    _parse_partition(folder) for folder in release.folders(table)
                ]
                if len(set(partitions)) == len(partitions):
                    continue
                if None in partitions:
                    release.replace(table, release.read(table))
                else:
                    release.replace_parts(
                        table, release.read(table), partition_expr, set(partitions)
                    )
        return release.figures

    def unused_folders(self) -> list[str]:
        """Return the directories of earlier runs that the latest manifest does not reference."""
        snapshot = self.current()
        referenced_folders = (
            folder for table in snapshot.tables.values() for folder in table["folders"]
        )
        referenced_runs = {folder.partition("/")[0] for folder in referenced_folders}
        return [
            f"{self.path}/{run}"
            for run in HadoopPath(self.spark, f"{self.path}/run-*").matches()
            if run not in referenced_runs and int(run.split("-")[1]) <= snapshot.number
        ]


def collect_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in ``df``. A table's partition count is bounded."""
    return {value for (value,) in df.select(partition_expr).distinct().collect()}


def _parse_partition(folder: str) -> str | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PARTITION_COLUMN else None


def _may_contain_partitions(folder: str, parts: Collection[str]) -> bool:
    return _parse_partition(folder) is None or _parse_partition(folder) in parts
