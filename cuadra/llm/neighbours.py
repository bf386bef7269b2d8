"""Cosine nearest-neighbour search over a materialized index, using collision counting.

Vectors are range-partitioned by their first projection values, and each range's sorted arrays are
built once (:mod:`cuadra.llm.projections`). Identical vectors are deduplicated before indexing, and
oversized ranges are hash-partitioned into parts, so a very common vector cannot skew a task.

A query first searches its own range. The resulting search radius determines which other ranges it
is routed to, how wide its search windows are there, and which results they return.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    map_batches,
    flatten_texts,
)
from cuadra.llm.corpus import bounded_sample, deduplicate_by_key, filter_by_ids
from cuadra.llm.projections import (
    PAGE_ENTRIES,
    PLACE_TYPE,
    VALUE_TYPE,
    CollisionCounting,
    IndexPart,
    Ranges,
    cosine_to_distance,
    projections_for,
    build_sorted_arrays,
)
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

_EXAMPLES_PER_RANGE = 8
# Each vector dimension has its own range ids, starting at the dimension shifted by this many bits.
_RANGE_BITS = 32
_ROUTES_PER_CHUNK = 1 << 22
_NO_MIN_SCORE = -2.0
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """The materialized tables of a vector index, reusable across searches.

    In ``entries``, row ``place`` of a part holds the vector and each sorted array's entry at that
    position. ``parts`` holds the number of parts per range. ``copies`` maps each duplicate vector's
    ``copy_id`` to the lower ``vec_id`` under which it is indexed.
    """

    entries: DataFrame
    parts: DataFrame
    copies: DataFrame
    ranges: Ranges
    method: CollisionCounting

    def search(
        self, queries: DataFrame, k: int, *, batch_queries: int = 4096
    ) -> DataFrame:
        """Return each query's top ``k`` matches, as described in :func:`find_nearest_neighbours`.

        Each task processes about ``batch_queries`` queries.
        """
        queries = materialize(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        # Fetch k + 1 results, since a query may match itself.
        local_routes = self.routes(queries).withColumn("floor", F.lit(_NO_MIN_SCORE))
        matches = materialize(
            _select_top_k(self._visit(local_routes, k + 1, batch_queries), k + 1)
        )
        if len(self.ranges.cuts) > 1:
            min_scores = matches.filter(F.col("rank") == k + 1).selectExpr(
                "query_id", "score AS floor"
            )
            bounded = queries.join(min_scores, "query_id", "left").fillna(
                {"floor": _NO_MIN_SCORE}
            )
            other_matches = self._visit(self.routes(bounded), k + 1, batch_queries)
            matches = materialize(
                _select_top_k(other_matches.unionByName(matches.drop("rank")), k + 1)
            )
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy("copy_id")
        )
        duplicates = self.copies.withColumn("place", duplicate_rank).filter(
            F.col("place") <= k
        )
        duplicate_matches = lookup(matches, duplicates, "vec_id").select(
            "query_id", "copy_id", "score"
        )
        return _select_top_k(
            matches.drop("rank").union(duplicate_matches).filter("vec_id <> query_id"),
            k,
        )

    def routes(self, queries: DataFrame) -> DataFrame:
        """Add a ``ranges`` column listing the ranges to search for each ``embedding``.

        This is the query's own range or, if there is a ``floor`` column (minimum cosine score),
        the other ranges within the corresponding radius.
        """
        return materialize(_assign_ranges(queries, self.ranges, self.method))

    def _visit(self, routes: DataFrame, k: int, batch_queries: int) -> DataFrame:
        """Return up to ``k`` matches per query from each part of the ranges it is routed to."""
        method = self.method
        group_keys = ("range", "part", "batch")
        probes = routes.withColumn("range", F.explode("ranges")).drop("ranges")
        batch_counts = probes.groupBy("range").agg(
            F.ceil(F.count("*") / batch_queries).alias("batches")
        )
        plan = materialize(batch_counts.join(self.parts, "range"))
        entries = lookup(self.entries, plan, "range").withColumn(
            "batch", _explode_range("batches")
        )
        probes = lookup(probes, plan, "range").withColumn(
            "part", _explode_range("parts")
        )
        probes = probes.withColumn(
            "batch", F.pmod(F.xxhash64("query_id"), F.col("batches"))
        )
        return (
            entries.drop("parts", "batches")
            .groupBy(*group_keys)
            .cogroup(probes.drop("parts", "batches").groupBy(*group_keys))
            .applyInArrow(
                lambda part, batch: _search_part(part, batch, k, method), _MATCH_SCHEMA
            )
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    method: CollisionCounting = CollisionCounting(),
    *,
    block_vectors: int = 8192,
    batch_queries: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by cosine similarity.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. A query never matches its own id, ties are broken by the lower id, and
    all candidates are returned if there are fewer than ``k``. Vectors that are null, empty or zero,
    or contain a null or non-finite value, are excluded, and vectors of different dimensions are not
    compared. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    greatest vector. Other columns are ignored, and the result is empty if either input is.
    """
    index = build_index(vectors, method, block_vectors=block_vectors)
    return index.search(queries, k, batch_queries=batch_queries)


def build_index(
    vectors: DataFrame,
    method: CollisionCounting = CollisionCounting(),
    *,
    block_vectors: int = 8192,
    max_examples: int = 131_072,
) -> VectorIndex:
    """Index all valid vectors, in parts of up to about ``block_vectors`` (60,000 at most).

    Range boundaries are fitted on a sample of at most ``max_examples`` vectors.
    """
    vectors = _filter_valid_vectors(vectors)
    duplicates = _find_duplicate_vectors(vectors)
    distinct = filter_by_ids(
        vectors, duplicates.selectExpr("copy_id AS vec_id"), "left_anti"
    )
    target_ranges = min(
        distinct.count() / block_vectors, max_examples / _EXAMPLES_PER_RANGE
    )
    depth = min(math.ceil(math.log2(max(target_ranges, 1))), method.projections)
    ranges = Ranges.fit(
        _sample_projection_values(distinct, depth, max_examples, method)
    )
    with_range = _assign_ranges(distinct, ranges, method).withColumn(
        "range", F.col("ranges")[0]
    )
    part_counts = with_range.groupBy("range").agg(
        F.ceil(F.count("*") / block_vectors).alias("parts")
    )
    part_counts = materialize(part_counts)
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    partitioned = lookup(with_range, part_counts, "range").select(
        "range", part, "vec_id", "embedding"
    )
    schema = (
        f"{partitioned.schema.toDDL()}, place long, entries binary, page_values binary"
    )
    entries = partitioned.groupBy("range", "part").applyInArrow(
        lambda group: _build_index_part(group, method), schema
    )
    return VectorIndex(materialize(entries), part_counts, duplicates, ranges, method)


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Find identical vectors by comparing 128-bit digests, to avoid shuffling the vectors."""
    digest = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)))
    digests = materialize(
        vectors.select(F.col("vec_id").alias("copy_id"), digest.alias("digest"))
    )
    id_bounds = F.min("copy_id").alias("vec_id"), F.max("copy_id").alias("last_id")
    duplicate_groups = (
        digests.groupBy("digest").agg(*id_bounds).filter("last_id > vec_id")
    )
    duplicates = lookup(digests, duplicate_groups, "digest").filter("copy_id > vec_id")
    return materialize(duplicates.select("vec_id", "copy_id"))


def _sample_projection_values(
    vectors: DataFrame, depth: int, max_examples: int, method: CollisionCounting
) -> np.ndarray:
    """Return the first ``depth`` projection values for a sample of the vectors."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _batch_by_dimension(batches, max_examples):
            values = projections_for(method, matrix.shape[1]).of(matrix)[:, :depth]
            yield pa.record_batch(
                {"values": _matrix_to_binaries(values, np.ones(len(rows), int))}
            )

    if not depth:
        return np.zeros((0, 0))
    sample = bounded_sample(vectors.select("vec_id"), max_examples)
    projected = map_batches(
        filter_by_ids(vectors, sample, "left_semi"), project, "values binary"
    )
    return _binaries_to_matrix(projected.toArrow()["values"], VALUE_TYPE, depth)


def _assign_ranges(
    vectors: DataFrame, ranges: Ranges, method: CollisionCounting
) -> DataFrame:
    has_min_score = "floor" in vectors.columns

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _batch_by_dimension(
            batches, _ROUTES_PER_CHUNK // len(ranges.cuts) + 1
        ):
            dim = matrix.shape[1]
            radii = (
                cosine_to_distance(rows["floor"].to_numpy()) if has_min_score else None
            )
            row_indices, range_indices = ranges.reached(
                matrix, radii, projections_for(method, dim)
            )
            if has_min_score:
                row_indices = row_indices[len(rows) :]
                range_indices = range_indices[len(rows) :]
            range_ids = dim << _RANGE_BITS | range_indices[np.argsort(row_indices)]
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(rows)))
            yield rows.append_column("ranges", to_list_array(range_ids, offsets))

    return map_batches(vectors, route, f"{vectors.schema.toDDL()}, ranges array<long>")


def _build_index_part(part: pa.Table, method: CollisionCounting) -> pa.Table:
    part, positions = part.sort_by("vec_id"), np.arange(len(part))
    entries, page_values = build_sorted_arrays(_to_scaled_matrix(part), method)
    return (
        part.append_column("place", pa.array(positions))
        .append_column(
            "entries", _matrix_to_binaries(entries.T, np.ones_like(positions))
        )
        .append_column(
            "page_values",
            _matrix_to_binaries(page_values.T, positions % PAGE_ENTRIES == 0),
        )
    )


def _search_part(
    index_rows: pa.Table, queries: pa.Table, k: int, method: CollisionCounting
) -> pa.Table:
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(index_rows) and len(queries):
        index_rows = index_rows.sort_by("place")
        entries = _binaries_to_matrix(
            index_rows["entries"], PLACE_TYPE, method.projections
        ).T
        values = _binaries_to_matrix(
            index_rows["page_values"], VALUE_TYPE, method.projections
        ).T
        part = IndexPart(
            index_rows["vec_id"].to_numpy(),
            _to_scaled_matrix(index_rows),
            entries,
            values,
            method,
        )
        query_ids = queries["query_id"].to_numpy()
        for row, ids, scores in part.search_all(
            _to_scaled_matrix(queries), k, queries["floor"].to_numpy()
        ):
            matches.append((np.full(len(ids), query_ids[row]), ids, scores))
    return pa.table(
        [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    deduplicated = deduplicate_by_key(df, "vec_id", "embedding")
    return deduplicated.filter(is_finite & F.exists("embedding", lambda x: x != 0))


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of up to ``max_rows`` same-dimension vectors, each with its scaled matrix."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            same_dim = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim), max_rows):
                yield (rows := same_dim[start : start + max_rows]), _to_scaled_matrix(
                    rows
                )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix, with each row scaled by a power of two.

    The scaling preserves cosine similarity and prevents overflow when values are squared.
    """
    vectors = (
        flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _matrix_to_binaries(matrix: np.ndarray, row_counts: np.ndarray) -> pa.BinaryArray:
    """Serialize the matrix so that binary value ``i`` holds the next ``row_counts[i]`` rows."""
    return to_binary_array(
        matrix.ravel(), lengths_to_offsets(row_counts) * matrix.shape[1]
    )


def _binaries_to_matrix(
    values: pa.ChunkedArray, dtype: np.dtype, width: int
) -> np.ndarray:
    return flatten_texts(values.combine_chunks())[0].view(dtype).reshape(-1, width)
