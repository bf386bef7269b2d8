"""Connected components of rows linked, directly or transitively, by shared values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.operators.skew import lookup
from cuadra.operators.totals import union_tables
from cuadra.runtime.scratch import materialize, materialize_and_count


def find_linked_groups(
    df: DataFrame, key: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Return each linked row's ``key``, ``group_id`` (its group's lowest key) and ``group_size``.

    Two rows are linked if they have the same non-null value for any of the ``match_keys``.
    """
    members = connected_components(
        union_tables(_build_star_edges(df, key, match_key) for match_key in match_keys)
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "label").select(
        F.col("node").alias(key), "group_id", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with a ``label`` unique to its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash. This shrinks any graph by a constant factor on average, so the
    iteration count is logarithmic in the longest path and the total work is linear in the edges.
    Each hash seed is used for two consecutive iterations: the first gives a hub the lowest hash in
    its neighbourhood, and the second merges its remaining neighbours into it.
    """
    edges, label_maps = materialize(edges), []
    while True:
        label_maps.append(
            materialize(_label_by_min_neighbour(edges, seed=len(label_maps) // 2))
        )
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, label_maps[-1]), F.lit(True)
        )
        if not edge_count:
            break
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = lookup(
            label_map, labels.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return materialize(labels) if label_maps else labels


def _build_star_edges(df: DataFrame, key: str, match_key: Column) -> DataFrame:
    """Link each row to the lowest key with the same value, giving n - 1 edges, not all pairs."""
    values = df.select(F.col(key).alias("a"), match_key.alias("value")).dropna()
    hubs = (
        values.groupBy("value")
        .agg(F.min("a").alias("b"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return lookup(values, hubs, "value").select("a", "b").filter("a <> b")


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(node_col))

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("label")
        )
        .groupBy("node")
        .agg(F.min_by("label", hash_node("label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup(
            relabelled,
            label_map.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            keys_like=edges,
        )
    return (
        relabelled.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
