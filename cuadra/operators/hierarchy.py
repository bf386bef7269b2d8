"""Parent-child hierarchy traversal to any depth, with handling for cycles and missing parents.

Traversal uses pointer jumping: each iteration doubles the distance covered, so a chain of a million
levels takes about twenty iterations and the transitive closure is never built. Only non-leaf nodes
take part in the iterations; the far more numerous leaves are resolved in a single step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.money import total, zero_if_null
from cuadra.operators.skew import lookup
from cuadra.operators.totals import union_tables
from cuadra.runtime.scratch import materialize, materialize_and_count


def resolve_ancestor_chains(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the ``status``, ``top_id`` (last node) and ``depth`` of each row's ancestor chain.

    A ROOTED chain ends at a row with a null parent, and a BROKEN chain at a row whose parent is
    missing from the table. A CYCLE never ends, so its ``top_id`` and ``depth`` are null.
    """
    edges = df.select(key, parent_col).toDF("node", "parent")
    non_leaf_edges = edges.join(edges.select("parent").toDF("node").distinct(), "node")
    is_resolved = F.col("status").isNotNull()
    return _resolve_child_positions(
        edges, _get_final_positions(_traverse_ancestors(non_leaf_edges))
    ).select(
        F.col("node").alias(key),
        F.coalesce("status", F.lit("CYCLE")).alias("status"),
        F.when(is_resolved, F.col("reached")).alias("top_id"),
        F.when(is_resolved, F.col("steps")).alias("depth"),
    )


def held_back(
    df: DataFrame, key: str, parent_col: str, is_invalid: Column
) -> DataFrame:
    """Return rows that cannot be inserted after their parents, with ``status`` and ``blocked_by``.

    Each chain is followed up to its first invalid row, which is marked FAULTY and blocks its
    descendants as BELOW_FAULTY. Other blocked chains are BROKEN at a row with a missing parent, or
    are a CYCLE, which has no single blocking row. A self-referencing row is treated as a root.
    """
    effective_parent = F.when(
        ~is_invalid & (F.col(parent_col) != F.col(key)), F.col(parent_col)
    )
    edges = materialize(
        df.select(key, effective_parent.alias(parent_col), is_invalid.alias("_faulty"))
    )
    invalid_df = edges.filter("_faulty").select(F.col(key).alias("top_id"), "_faulty")
    invalid_status = F.when(F.col("depth") == 0, "FAULTY").otherwise("BELOW_FAULTY")
    return (
        lookup(
            materialize(resolve_ancestor_chains(edges, key, parent_col)),
            invalid_df,
            "top_id",
            "left",
        )
        .withColumn(
            "status",
            F.when(F.col("_faulty"), invalid_status).otherwise(F.col("status")),
        )
        .filter("status <> 'ROOTED'")
        .select(key, "status", F.col("top_id").alias("blocked_by"))
    )


def compute_subtree_totals(
    df: DataFrame, key: str, parent_col: str, amount_col: str
) -> DataFrame:
    """Return ``children``, ``descendants``, ``levels`` and ``amount_below`` for each parent.

    Rows in or below a cycle are excluded. Each parent starts with the totals of its direct children
    and, in iteration k, propagates its accumulated totals to the ancestor 2**k levels up. Every
    distance is a unique sum of powers of two, so each value reaches each ancestor exactly once.
    """
    child_totals = df.groupBy(F.col(parent_col).alias("node")).agg(
        F.count("*").alias("children"),
        F.count("*").alias("descendants"),
        F.lit(1).cast("long").alias("levels"),
        total(amount_col).alias("amount_below"),
    )
    parents = child_totals.join(
        df.select(key, parent_col).toDF("node", "parent"), "node"
    )
    *iterations, last_iteration = _traverse_ancestors(parents.select("node", "parent"))
    subtree_totals = parents.drop("parent").join(
        _filter_unresolved(last_iteration), "node", "left_anti"
    )
    for positions in iterations:
        subtree_totals = _propagate_to_ancestors(
            subtree_totals, _filter_unresolved(positions)
        )
    return subtree_totals.withColumnRenamed("node", key)


def _propagate_to_ancestors(
    subtree_totals: DataFrame, ancestors: DataFrame
) -> DataFrame:
    contribution = F.struct(
        F.col("reached").alias("node"),
        F.lit(0).alias("children"),
        "descendants",
        (F.col("levels") + F.col("steps")).alias("levels"),
        "amount_below",
    )
    return (
        subtree_totals.join(ancestors, "node", "left")
        .select(F.inline(F.array(F.struct(*subtree_totals.columns), contribution)))
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.sum("children").alias("children"),
            F.sum("descendants").alias("descendants"),
            F.max("levels").alias("levels"),
            F.sum("amount_below").alias("amount_below"),
        )
    )


def _traverse_ancestors(edges: DataFrame) -> list[DataFrame]:
    """Return materialized positions per iteration, for the nodes unresolved when it started.

    Each ``node`` has ``reached`` an ancestor ``steps`` levels up; ``status`` is null until its
    chain ends. Depths are contiguous, so once an iteration resolves no chain, only cycles remain.
    """
    edges = materialize(edges)
    initial_positions = edges.selectExpr(
        "node", "node AS reached", "0L AS steps", "NULL AS status"
    )
    positions = _resolve_child_positions(edges, initial_positions)
    iterations = []
    prev_unresolved_count = None
    while True:
        materialized_df, unresolved_count = materialize_and_count(
            positions, F.col("status").isNull()
        )
        iterations.append(materialized_df)
        if unresolved_count in (0, prev_unresolved_count):
            return iterations
        prev_unresolved_count = unresolved_count
        next_hops = _get_final_positions(iterations).toDF(
            "reached", "further", "more_steps", "status"
        )
        positions = lookup(
            _filter_unresolved(materialized_df), next_hops, "reached"
        ).selectExpr(
            "node", "further AS reached", "steps + more_steps AS steps", "status"
        )


def _resolve_child_positions(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Derive each node's position from its parent's. With no match, the chain ends at the node."""
    is_chain_end = F.col("steps").isNull()
    status = F.when(F.col("parent").isNull(), "ROOTED").when(is_chain_end, "BROKEN")
    return lookup(
        edges, positions.withColumnRenamed("node", "parent"), "parent", "left"
    ).select(
        "node",
        F.coalesce("reached", "node").alias("reached"),
        zero_if_null(F.col("steps") + 1).alias("steps"),
        status.otherwise(F.col("status")).alias("status"),
    )


def _filter_unresolved(positions: DataFrame) -> DataFrame:
    return positions.filter("status IS NULL").drop("status")


def _get_final_positions(iterations: list[DataFrame]) -> DataFrame:
    """Return the position of every traversed node after the last iteration."""
    return union_tables(
        [*(df.filter("status IS NOT NULL") for df in iterations[:-1]), iterations[-1]]
    )
