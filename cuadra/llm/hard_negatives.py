"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Anchors are clustered by direction and partitioned into batches. A candidate is routed only to the
batches that can use it: as a positive to those containing its label, and as a negative to those
containing a cluster for which its score upper bound meets the minimum required score. Each batch's
candidates are then hash-partitioned into blocks. For each block, a task sorts one shared candidate
list per cluster and scans it for the cluster's anchors (:mod:`cuadra.llm.shared_lists`). Batch and
block sizes are bounded, so a very common vector or label does not cause task skew.

Candidates are processed in rounds of increasing size, in ascending id order. Results from earlier
rounds raise the score threshold, so later lists are shorter and scans stop earlier. The result is
exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    map_batches,
    offsets_to_segment_ids,
    ranges,
    run_start_mask,
)
from cuadra.llm.corpus import bounded_sample, deduplicate_by_key
from cuadra.llm.shared_lists import (
    LabelledVectors,
    TopKCandidates,
    Vectors,
    fit_cluster_centres,
    score_upper_bounds,
    scan_shared_list,
)
from cuadra.operators.ordered import add_row_index
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

_MAX_SCORE = (1 << 63) - 1
_ANCHORS_PER_CLUSTER = 64
_EXAMPLES_PER_CLUSTER = 8
_WAVE_GROWTH = 16
_ANGLES_PER_CHUNK = 1 << 20
_SEARCH_KEYS = ["anchor_id", "search_id"]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive, inclusive.
    Lower scores give little training signal, and higher ones are likely mislabelled positives.
    Components are multiplied by ``scale`` and floored, so scores are integers and ties are exact.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    max_examples: int = 8192,
    block_vectors: int = 8192,
    batch_anchors: int = 8192,
) -> DataFrame:
    """Return the top negatives by inner product for each (anchor, positive) pair.

    The input has ``vec_id``, ``embedding`` and ``label``. Positives are the top-scoring other rows
    with the anchor's label; negatives have a different label. Ties go to the lower id, and if too
    few rows qualify, all are returned. The output columns are ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Clusters are
    fitted on at most ``max_examples`` anchors and affect performance only.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or its
    inner product with itself would overflow 64 bits. Shorter vectors are treated as zero-padded.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and empty
    input produces no rows.
    """
    candidates = add_row_index(
        _prepare_vectors(vectors, is_anchor, config.scale), ["vec_id"], "place"
    )
    anchors = candidates.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    index = _SharedListIndex(
        candidates,
        *_cluster_anchors(anchors, max_examples),
        block_vectors,
        batch_anchors,
    )
    full_score_range = F.lit(-_MAX_SCORE).alias("low"), F.lit(_MAX_SCORE).alias("high")
    searches = anchors.select(
        "anchor_id", F.col("anchor_id").alias("search_id"), *full_score_range
    )
    positives = index.best(searches, config.positives, same_label=True).selectExpr(
        "anchor_id", "vec_id AS search_id", "score AS positive_score"
    )
    one_percent = F.col("positive_score").cast("decimal(19,0)") / 100
    searches = positives.select(
        *_SEARCH_KEYS,
        F.ceil(one_percent * config.low_percent).cast("long").alias("low"),
        F.floor(one_percent * config.high_percent).cast("long").alias("high"),
    )
    return (
        index.best(searches, config.negatives, same_label=False)
        .join(positives, _SEARCH_KEYS)
        .select("anchor_id", "search_id", "rank", "vec_id", "positive_score", "score")
        .toDF(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


@dataclass(frozen=True)
class _SharedListIndex:
    """Top-k search index over clustered anchors and candidates numbered by id order (``place``)."""

    candidates: DataFrame
    anchors: DataFrame
    centres: np.ndarray
    block_vectors: int
    batch_anchors: int

    def best(self, searches: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return ``rank``, ``vec_id`` and ``score`` of each search's top k in ``[low, high]``."""
        rank = F.row_number().over(
            Window.partitionBy(_SEARCH_KEYS).orderBy(F.desc("score"), "vec_id")
        )
        top_k = None
        active_searches = searches
        start = 0
        count = self.candidates.count()
        while top_k is None or start < count:
            stop = max(start, self.block_vectors) * _WAVE_GROWTH
            candidates = self.candidates.filter(F.col("place").between(start, stop - 1))
            anchors = self._walkers(active_searches, same_label)
            routed = (
                _route_candidates_by_label(candidates, anchors)
                if same_label
                else self._by_bound(candidates, anchors)
            )
            matches = self._walk(routed, anchors, k, same_label)
            matches = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            top_k = materialize(
                matches.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            # Later rounds have higher ids and lose ties, so they must exceed the current k-th score.
            kth_best = searches.join(
                top_k.filter(F.col("rank") == k), _SEARCH_KEYS, "left"
            )
            active_searches = kth_best.withColumn(
                "low", F.coalesce(F.col("score") + 1, "low")
            )
            start = stop
        return top_k

    def _walkers(self, searches: DataFrame, same_label: bool) -> DataFrame:
        """Return the anchors with a non-empty score range, adding ``searches`` and ``batch``."""
        score_ranges = F.collect_list(F.struct("search_id", "low", "high")).alias(
            "searches"
        )
        anchor_searches = (
            searches.filter("low <= high").groupBy("anchor_id").agg(score_ranges)
        )
        sort_keys = [*(["label"] if same_label else []), "cluster", "anchor_id"]
        indexed = add_row_index(
            self.anchors.join(anchor_searches, "anchor_id"), sort_keys, "batch"
        )
        return indexed.withColumn("batch", F.expr(f"batch div {self.batch_anchors}"))

    def _by_bound(self, candidates: DataFrame, anchors: DataFrame) -> DataFrame:
        """Add the ``batches`` in which a candidate's score upper bound meets a cluster threshold."""
        threshold = F.array_min("searches.low") / F.greatest("length", F.lit(1))
        aggregates = (
            F.max("angle"),
            F.min(threshold),
            F.min("batch"),
            F.max("batch") + 1,
        )
        # Safe to collect to the driver: there are fewer clusters than sampled examples.
        clusters = (
            anchors.groupBy("cluster").agg(*aggregates).toArrow().sort_by("cluster")
        )
        cluster_ids, max_angles, thresholds, starts, ends = (
            column.to_numpy() for column in clusters.columns
        )
        centres = self.centres[cluster_ids]
        batch_count = int(ends.max(initial=1))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, vectors in _iter_vector_slices(
                batches, len(centres) + batch_count
            ):
                row_idx, cluster_idx = np.nonzero(
                    score_upper_bounds(vectors, centres, max_angles) >= thresholds
                )
                routes = ranges(
                    row_idx * batch_count + starts[cluster_idx],
                    (ends - starts)[cluster_idx],
                )
                row_idx, batch_ids = np.divmod(
                    routes[run_start_mask(routes)], batch_count
                )
                offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(rows)))
                yield rows.append_column("batches", to_list_array(batch_ids, offsets))

        return map_batches(
            candidates, route, f"{candidates.schema.toDDL()}, batches array<long>"
        )

    def _walk(
        self, candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        def search(block: pa.Table, batch: pa.Table) -> pa.Table:
            return _search_block(block, batch, k, same_label)

        def group_by_block(df: DataFrame, block: Column) -> GroupedData:
            df = lookup(df, block_counts, "batch").withColumn("block", block)
            return df.drop("blocks").groupBy("batch", "block")

        candidates = candidates.select(
            F.explode("batches").alias("batch"), "vec_id", "label", "vector"
        )
        num_blocks = F.ceil(F.count("*") / self.block_vectors).alias("blocks")
        block_counts = materialize(candidates.groupBy("batch").agg(num_blocks))
        return (
            group_by_block(candidates, F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
            .cogroup(
                group_by_block(
                    anchors, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
                )
            )
            .applyInArrow(
                search, "anchor_id long, search_id long, vec_id long, score long"
            )
        )


def _route_candidates_by_label(candidates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Keep the candidates that share a label with an anchor, adding those anchors' ``batches``."""
    batches = F.sequence(F.min("batch"), F.max("batch")).alias("batches")
    return lookup(candidates, anchors.groupBy("label").agg(batches), "label")


def _search_block(
    block: pa.Table, batch: pa.Table, k: int, same_label: bool
) -> pa.Table:
    names = [*_SEARCH_KEYS, "vec_id", "score"]
    if not len(block) or not len(batch):
        return pa.table([pa.array([], pa.int64())] * len(names), names)
    block = block.sort_by("vec_id")
    labels = pc.unique(batch["label"])
    width = max(_max_list_length(block["vector"]), _max_list_length(batch["vector"]))

    def to_labelled_vectors(table: pa.Table, id_column: str) -> LabelledVectors:
        label_codes = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        return LabelledVectors(
            table[id_column].to_numpy(), label_codes, _vectors(table["vector"], width)
        )

    candidates = to_labelled_vectors(block, "vec_id")
    anchors = to_labelled_vectors(batch, "anchor_id")
    offsets = lengths_to_offsets(pc.list_value_length(batch["searches"]).to_numpy())
    search_ids, low, high = (
        field.to_numpy() for field in pc.list_flatten(batch["searches"]).flatten()
    )
    top_k = TopKCandidates(offsets, low, high, k)
    clusters = batch["cluster"].to_numpy()
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        scan_shared_list(anchors, members, candidates, same_label, top_k)
    search_idx, scores, ids = top_k.leading(np.arange(len(low)))
    return pa.table(
        [
            anchors.ids[offsets_to_segment_ids(offsets)[search_idx]],
            search_ids[search_idx],
            ids,
            scores,
        ],
        names,
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Deduplicate by id, drop invalid rows and quantize each embedding to an integer ``vector``."""
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        "label",
        is_anchor.alias("is_anchor"),
    )
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, NaN and infinity all propagate through this sum and fail the comparison below.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return (
        deduplicate_by_key(df, "vec_id", "embedding")
        .filter(F.col("label").isNotNull() & (squared_norm_bound < float(_MAX_SCORE)))
        .select(
            "vec_id", "label", "is_anchor", F.transform(scaled, lambda x: F.floor(x))
        )
        .toDF("vec_id", "label", "is_anchor", "vector")
    )


def _cluster_anchors(
    anchors: DataFrame, max_examples: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the anchors with ``length``, ``cluster`` and ``angle`` to centre, and the centres."""
    sample = bounded_sample(anchors.select("vector"), max_examples).toArrow()["vector"]
    num_clusters = min(
        anchors.count() // _ANCHORS_PER_CLUSTER, len(sample) // _EXAMPLES_PER_CLUSTER
    )
    centres = fit_cluster_centres(_vectors(sample), num_clusters)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _iter_vector_slices(batches, len(centres)):
            angles = vectors.angles(centres)
            new_columns = [vectors.lengths, angles.argmin(axis=1), angles.min(axis=1)]
            names = [*rows.column_names, "length", "cluster", "angle"]
            yield pa.record_batch([*rows.columns, *new_columns], names)

    schema = f"{anchors.schema.toDDL()}, length double, cluster long, angle double"
    return materialize(map_batches(anchors, assign_clusters, schema)), centres


def _iter_vector_slices(
    batches: Iterator[pa.RecordBatch], angles_per_row: int
) -> Iterator[tuple[pa.RecordBatch, Vectors]]:
    max_rows = _ANGLES_PER_CHUNK // angles_per_row + 1
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield (rows := batch[start : start + max_rows]), _vectors(rows["vector"])


def _max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _vectors(lists: pa.Array | pa.ChunkedArray, width: int | None = None) -> Vectors:
    """Convert Arrow lists to vectors, zero-padded to ``width`` (default: the longest list)."""
    values, offsets = flatten_lists(lists)
    matrix = np.zeros((len(lists), width or _max_list_length(lists)))
    matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = values
    return Vectors.of(matrix)
