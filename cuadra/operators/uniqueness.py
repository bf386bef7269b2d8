"""Enforce multiple unique constraints on a table, with the same result as row-by-row inserts.

A rejected row does not block later rows, so a row's outcome can depend on a chain of earlier
conflicts. Only rows that share a key value are considered, and they are resolved iteratively. In
each iteration, a row that is the earliest pending row for all of its values is accepted, and every
other row with one of those values is rejected. This resolves most rows at once, even when the data
is so skewed that a third of them share one value.

Such an iteration resolves only two rows of a long chain. After an iteration with little progress,
the rows are therefore grouped into connected components of the conflict graph, and a bounded number
of the earliest rows in each component are replayed sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.arrays import chunk_array, evaluate_once
from cuadra.operators.checks import DUPLICATE, REASONS_COLUMN
from cuadra.operators.components import connected_components
from cuadra.operators.constraints import Unique
from cuadra.operators.ordered import add_row_number_per_key
from cuadra.operators.skew import lookup
from cuadra.operators.totals import union_tables
from cuadra.runtime.scratch import materialize, materialize_and_count

CONFLICT_COLUMNS = ("clash_key", "duplicate_of")

# Up to this many rows, a sequential replay is faster than starting another iteration.
_SMALL_ROW_COUNT = 2048


def reject_clashes(
    screened: DataFrame,
    keys: Sequence[Unique],
    entered: str,
    *,
    replayed_rows: int = 131_072,
) -> DataFrame:
    """Reject each valid row that shares a unique key value with an earlier accepted row.

    Rows are ordered by ``entered``, which must uniquely identify a row. A rejected row gets the
    reason DUPLICATE, with the first violated key in ``clash_key`` and the row that owns the value
    in ``duplicate_of``. Key values containing a null never conflict, and invalid rows do not block
    other rows. ``replayed_rows`` limits the work per task and does not affect the result.
    """
    screened = materialize(screened)
    claims_df = _find_conflicting_claims(
        screened.filter(F.isnull(REASONS_COLUMN)), keys, entered
    )
    first_violated_key = F.lit([key.column for key in keys])[F.min("key")]
    conflicts_df = (
        lookup(claims_df, _resolve_value_owners(claims_df, replayed_rows), "value")
        .filter("owner < claimant")
        .groupBy("claimant")
        .agg(first_violated_key, F.min_by("owner", "key"))
        .toDF(entered, *CONFLICT_COLUMNS)
    )
    reasons = F.when(F.col("clash_key").isNotNull(), DUPLICATE).otherwise(
        F.col(REASONS_COLUMN)
    )
    return screened.join(conflicts_df, entered, "left").select(
        *screened.drop(REASONS_COLUMN).columns,
        *CONFLICT_COLUMNS,
        reasons.alias(REASONS_COLUMN),
    )


def _find_conflicting_claims(
    df: DataFrame, keys: Sequence[Unique], entered: str
) -> DataFrame:
    """Return the row ID (``claimant``), ``key`` index and ``value`` ID of duplicated key values."""

    def build_claim(key_index: int, key: Unique) -> Column:
        parts = F.array(*(F.col(name).cast("string") for name in key.names))
        return F.struct(
            F.lit(key_index).alias("key"), F.when(key.applies(), parts).alias("parts")
        )

    claim = F.explode(
        F.array(*(build_claim(*indexed_key) for indexed_key in enumerate(keys)))
    )
    claims_df = df.select(F.col(entered).alias("claimant"), claim.alias("claim"))
    claims_df = claims_df.filter("claim.parts IS NOT NULL")
    duplicates_df = claims_df.groupBy("claim").count().filter("count > 1")
    value_ids_df = materialize(
        duplicates_df.select("claim", F.monotonically_increasing_id().alias("value"))
    )
    return materialize(
        lookup(claims_df, value_ids_df, "claim").select(
            "claimant", "claim.key", "value"
        )
    )


def _resolve_value_owners(claims_df: DataFrame, replayed_rows: int) -> DataFrame:
    """Return each ``value`` that belongs to an accepted row, with that row's ID as ``owner``."""
    claimants_df = claims_df.groupBy("claimant").agg(
        F.collect_list("value").alias("wanted")
    )
    pending_df, pending_count = materialize_and_count(claimants_df, F.lit(True))
    owner_dfs, use_replay = [], False
    while pending_count > (
        replayed_rows if use_replay else min(replayed_rows, _SMALL_ROW_COUNT)
    ):
        owners_df = (
            _replay_inserts(_take_first_per_component(pending_df, replayed_rows))
            if use_replay
            else _get_unblocked_claims(pending_df)
        )
        owner_dfs.append(materialize(owners_df))
        resolved_df = lookup(
            _explode_claims(pending_df), owner_dfs[-1], "value", "left_semi"
        )
        unresolved_df = pending_df.join(resolved_df, "claimant", "left_anti")
        pending_df, remaining_count = materialize_and_count(unresolved_df, F.lit(True))
        pending_count, use_replay = (
            remaining_count,
            not use_replay and 2 * remaining_count > pending_count,
        )
    return union_tables(
        [
            *owner_dfs,
            materialize(_replay_inserts(pending_df.withColumn("label", F.lit(0)))),
        ]
    )


def _explode_claims(pending_df: DataFrame) -> DataFrame:
    return pending_df.withColumn("value", F.explode("wanted"))


def _get_unblocked_claims(pending_df: DataFrame) -> DataFrame:
    """Return ``value`` and ``owner`` for rows that do not conflict with an earlier pending row."""
    required_count = F.min_by(F.size("wanted"), "claimant")
    return (
        _explode_claims(pending_df)
        .groupBy("value")
        .agg(F.min("claimant").alias("owner"), required_count.alias("needs"))
        .groupBy("owner", "needs")
        .agg(F.collect_list("value").alias("leads"))
        .filter("size(leads) = needs")
        .select(F.explode("leads").alias("value"), "owner")
    )


def _take_first_per_component(pending_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each connected component, with the component ``label``.

    Their outcome does not depend on any of the remaining rows.
    """
    nodes_df = pending_df.selectExpr("*", "wanted[0] AS node")
    edges_df = (
        _explode_claims(nodes_df).selectExpr("node AS a", "value AS b").distinct()
    )
    components_df = lookup(nodes_df, connected_components(edges_df), "node")
    return add_row_number_per_key(components_df, "label", ["claimant"], "place").filter(
        F.col("place") <= limit
    )


def _replay_inserts(components_df: DataFrame) -> DataFrame:
    """Simulate sequential inserts per ``label`` and return each accepted value with its owner.

    Appending to an array copies it, so rows are processed in chunks, and each chunk is checked
    against the previously accepted values only once.
    """

    def append_values(acc: Column, values: Column, owners: Column) -> Column:
        all_values = F.concat(acc.value, values)
        all_owners = F.concat(acc.owner, owners)
        return F.struct(all_values.alias("value"), all_owners.alias("owner"))

    def insert_row(acc: Column, row: Column) -> Column:
        updated = append_values(
            acc, row.wanted, F.array_repeat(row.claimant, F.size(row.wanted))
        )
        return F.when(F.arrays_overlap(acc.value, row.wanted), acc).otherwise(updated)

    def insert_chunk(acc: Column, chunk: Column) -> Column:
        candidates = evaluate_once(
            F.array_intersect(acc.value, F.flatten(chunk.wanted)),
            lambda conflicts: F.filter(
                chunk, lambda row: ~F.arrays_overlap(conflicts, row.wanted)
            ),
        )
        accepted = F.aggregate(candidates, initial_state, insert_row)
        return evaluate_once(
            accepted, lambda new: append_values(acc, new.value, new.owner)
        )

    id_type = components_df.schema["claimant"].dataType.simpleString()
    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<value: array<long>, owner: array<{id_type}>>"
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("claimant", "wanted")))
    return (
        components_df.groupBy("label")
        .agg(
            F.aggregate(chunk_array(sorted_rows), initial_state, insert_chunk).alias(
                "taken"
            )
        )
        .select(F.inline(F.arrays_zip("taken.value", "taken.owner")))
    )
