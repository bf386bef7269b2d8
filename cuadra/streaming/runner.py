"""Write a stream to a target store, committing one release per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.totals import Metrics
from cuadra.runtime.files import HadoopPath
from cuadra.runtime.scratch import temporary_table
from cuadra.sources.literal import literal_table
from cuadra.sources.store import Release, Store, collect_partitions

BATCH_BYTES = 64 * 1024**3

ApplyBatch = Callable[[DataFrame, Release], None]


def deduplicate_across_batches(
    apply_batch: ApplyBatch, state_table: str, keys: Sequence[str], date_column: str
) -> ApplyBatch:
    """Wrap ``apply_batch`` so it only receives rows whose keys no earlier batch has delivered.

    Keys are written to ``state_table`` in the same release and never expire. Duplicates have the
    same date in ``date_column``, null included, so a batch is only compared with the stored keys
    for the dates it contains.
    """
    date = F.col(date_column).cast("date")
    month = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))

    def apply_deduplicated(batch_df: DataFrame, release: Release) -> None:
        seen_df = release.read_parts(
            state_table, collect_partitions(batch_df, month), like=batch_df
        )
        dates_df = F.broadcast(batch_df.select(date.alias("_day")).distinct())
        seen_df = seen_df.join(
            dates_df, date.eqNullSafe(F.col("_day")), "left_semi"
        ).select(*keys)
        new_df = batch_df.dropDuplicates(list(keys)).join(
            seen_df, list(keys), "left_anti"
        )
        with temporary_table(new_df, batch_df.sparkSession) as new_df:
            new_keys_df = new_df.select(*keys, date).repartitionByRange(
                date_column, *keys
            )
            release.replace_parts(state_table, new_keys_df, month, parts=None)
            apply_batch(new_df, release)

    return apply_deduplicated


def run_stream(
    name: str,
    stream_df: DataFrame,
    target: Store,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> Metrics:
    """Apply each micro-batch to the target exactly once and return the total committed batch count.

    Stops after processing the available files unless ``every`` sets a trigger interval, such as
    ``"1 minute"``. The batch count is committed together with the tables, so a batch that Spark
    replays after a restart is detected and skipped.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{target.path}/_checkpoints/{name}"
    batch_count_key = f"{name} batches"

    def get_committed_count() -> int:
        return target.current().marks.get(batch_count_key, 0)

    def commit_batch(batch_df: DataFrame, batch_count: int) -> None:
        with target.release() as release:
            apply_batch(batch_df, release)
            release.marks[batch_count_key] = batch_count

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= get_committed_count():
            # Materialize the batch so Spark has size statistics and can prune columns.
            with temporary_table(batch_df, spark) as materialized_df:
                commit_batch(materialized_df, batch_id + 1)

    if get_committed_count() and not HadoopPath(spark, checkpoint).matches():
        raise FileNotFoundError(
            f"{checkpoint} is gone; rebuild the stream in a new target."
        )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if (
        batch_count_key not in target.current().marks
    ):  # No input files yet; commit empty tables.
        commit_batch(literal_table(spark, stream_df.schema.toDDL(), []), 0)
    return {"batches": get_committed_count()}
