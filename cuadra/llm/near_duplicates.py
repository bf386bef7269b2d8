"""Near-duplicate document detection using an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Each representative is indexed under every (coordinate, value) of its signature. Its prefix is
   its shared postings, rarest first, without the last T - 1. Two signatures that collide T times
   must share a prefix key. Most documents have fewer than T shared postings and are filtered out.
3. Posting lists with the same lowest document id form a bucket (``cell``), so a signature is
   shuffled to a few buckets rather than to every list. Collisions are counted within bounded
   tiles. Texts are fetched for verification only for pairs that reach the threshold.
4. A large bucket is first joined only within small blocks, each including the bucket's most
   representative document (``hub``). This connects a large near-duplicate cluster in linear time.
5. If many documents in a bucket are still unconnected, they usually share a template. Counting the
   shingles that no other component has gives a Jaccard upper bound in linear time. Documents that
   cannot match are pruned, and the rest are compared with the one closest to the bare template.
6. The remaining pairs in a bucket are joined block against block, skipping pairs within its largest
   component. No posting list is capped, and a document's candidates are listed one tile at a time.

Throughout, ``seats`` holds bucket assignments: one row per document and bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import to_binary_array, to_list_array, map_slices, segment_sums
from cuadra.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    deduplicate_documents,
    filter_by_ids,
)
from cuadra.llm.minhash import MinHash
from cuadra.llm.words import mix64
from cuadra.operators.components import connected_components
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize, materialize_and_count

# Base weight of a document. Each shingle adds one unit, so long texts produce smaller blocks.
_UNITS_PER_DOCUMENT = 2000
# Replicating a text to this many blocks costs about as much as counting its private shingles.
_MAX_CHEAP_BLOCKS = 4
_FIRST_BLOCK, _LATER_BLOCK = 64, 384
_EDGE_SCHEMA = "a long, b long"


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: MinHash = MinHash(),
    *,
    first_block: int = _FIRST_BLOCK,
    later_block: int = _LATER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms one
    shingle; a null or wordless text has none and matches nothing. ``component_id`` is the lowest id
    in the connected component, and that document is kept. Rows with a null ``doc_id`` are dropped,
    and duplicate ids are deduplicated by keeping the greatest text. The block sizes, in documents,
    bound the work per task and do not affect the result. Texts are never truncated, other columns
    are ignored, and empty input produces an empty result.
    """
    return _assign_components(
        deduplicate_documents(documents), rule, first_block, later_block
    )


def remove_near_duplicates(
    documents: DataFrame, rule: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, with all their columns."""
    documents = deduplicate_by_key(documents)
    groups = _assign_components(
        select_id_and_text(documents), rule, _FIRST_BLOCK, _LATER_BLOCK
    )
    return filter_by_ids(
        documents, groups.filter("NOT kept").select("doc_id"), "left_anti"
    )


def _assign_components(
    texts: DataFrame, rule: MinHash, first_block: int, later_block: int
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, abridged binary"
    sketches = materialize(
        map_slices(texts, lambda rows: _compute_sketches(rows, rule), schema)
    )
    nonempty = sketches.filter(F.col("n_shingles") > 0)
    exact_mapping = _map_exact_duplicates(nonempty)
    prefixes = _compute_prefix_keys(
        filter_by_ids(nonempty, exact_mapping.select("doc_id"), "left_anti"), rule
    )
    weights = sketches.selectExpr(
        "doc_id", "abridged", f"n_shingles + {_UNITS_PER_DOCUMENT} units"
    )
    members = prefixes
    for df in (texts, weights):
        members = members.join(
            filter_by_ids(df, prefixes.select("doc_id"), "left_semi"), "doc_id"
        )

    near_mapping = _map_near_duplicates(
        materialize(members), rule, first_block, later_block
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(
        _compose_mappings(exact_mapping, near_mapping), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(rows: pa.RecordBatch, rule: MinHash) -> dict:
    shingles, offsets = rule.sets(rows["text"])
    digests = np.column_stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
    )
    row_offsets = np.arange(len(offsets))
    signatures = rule.signatures(shingles, offsets)
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": to_binary_array(digests.ravel(), 2 * row_offsets),
        "signature": to_list_array(signatures.ravel(), rule.coordinates * row_offsets),
        "abridged": rule.abridged(signatures),
    }


def _map_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to the lowest id with the same digest, as ``component``."""
    digests = sketches.select("doc_id", "digest")
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("component"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    mapping = lookup(digests, duplicate_groups, "digest").select("doc_id", "component")
    return materialize(mapping.filter("doc_id <> component"))


def _compute_prefix_keys(sketches: DataFrame, rule: MinHash) -> DataFrame:
    """Return ``prefix`` keys and buckets (``cells``) of documents that can reach the threshold."""
    postings = sketches.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = materialize(
        postings.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("cell"))
        .filter(F.col("size") > 1)
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct("size", "key", "cell")))
    prefix = F.slice("shared", 1, F.size("shared") - rule.min_collisions + 1)
    return materialize(
        lookup(postings, shared_keys.hint("shuffle_hash"), "key")
        .groupBy("doc_id")
        .agg(sorted_keys.alias("shared"), F.sum("size").alias("collisions"))
        .filter(F.size("shared") >= rule.min_collisions)
        .withColumns({"prefix": prefix.key, "cells": F.array_distinct(prefix.cell)})
        .drop("shared")
    )


def _map_near_duplicates(
    members: DataFrame, rule: MinHash, first_block: int, later_block: int
) -> DataFrame:
    """Map each near duplicate in ``members`` to the lowest id in its connected component."""

    def match_blocks(seats: DataFrame) -> DataFrame:
        candidates = _colliding(_assign_tiles(seats, first_block), members, rule)
        with_texts = lookup(
            candidates, members.select("doc_id", "text"), "doc_id", keys_like=seats
        )
        edges = with_texts.groupBy("bundle").applyInArrow(
            lambda group: rule.confirm(group), _EDGE_SCHEMA
        )
        return _map_to_component_min(edges)

    singleton = F.col("doc_id").alias("component")
    assignments = members.select(
        "doc_id", "units", "collisions", singleton, F.explode("cells").alias("cell")
    )
    assignments = _assign_bucket_hubs(assignments, F.col("collisions"), first_block)
    mapping = match_blocks(_assign_diagonal_blocks(assignments))
    assignments, num_costly = _find_unresolved_buckets(
        assignments.filter(F.col("blocks") > 1), mapping, later_block
    )
    if num_costly:
        matchable = _prune_by_jaccard_bound(assignments.filter("costly"), members, rule)
        matchable = _assign_bucket_hubs(matchable, -F.col("private"), first_block)
        mapping = _compose_mappings(
            mapping, match_blocks(_assign_diagonal_blocks(matchable))
        )
        remaining = assignments.filter("NOT costly").unionByName(
            matchable, allowMissingColumns=True
        )
        assignments, _ = _find_unresolved_buckets(remaining, mapping, later_block)
    return _compose_mappings(mapping, match_blocks(_all_blocks(assignments)))


def _assign_bucket_hubs(
    seats: DataFrame, hub_score: Column, block_size: int
) -> DataFrame:
    """Add each bucket's block count and top-scoring document (``hub``); drop singleton buckets."""
    buckets = seats.groupBy("cell").agg(
        F.count("*").alias("size"),
        _block_count(F.sum("units"), block_size).alias("blocks"),
        F.max_by("doc_id", hub_score).alias("hub"),
    )
    return materialize(lookup(seats, buckets.filter(F.col("size") > 1), "cell"))


def _block_count(units: Column, block_size: int) -> Column:
    return F.ceil(units / (block_size * _UNITS_PER_DOCUMENT))


def _hash_to_block(count_column: str) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id"), F.col(count_column))


def _assign_diagonal_blocks(seats: DataFrame) -> DataFrame:
    """Assign rows to blocks for a per-block self-join, replicating the hub to every block."""
    hub_blocks = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block = F.explode(hub_blocks.otherwise(F.array(_hash_to_block("blocks"))))
    return seats.withColumn("block", block).withColumn("other", F.col("block"))


def _find_unresolved_buckets(
    seats: DataFrame, mapping: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Return the rows of buckets that still have several components, and the ``costly`` count.

    ``core`` is a bucket's largest component, and ``outer_blocks`` is the number of blocks needed
    for all the others. A bucket is ``costly`` if that number exceeds ``_MAX_CHEAP_BLOCKS``.
    """
    mapped = seats.select("doc_id", "cell", "units").join(mapping, "doc_id", "left")
    seats = materialize(
        mapped.withColumn("component", F.coalesce("component", "doc_id"))
    )
    buckets = (
        seats.groupBy("cell", "component")
        .agg(F.sum("units").alias("units"))
        .groupBy("cell")
        .agg(
            F.max_by("component", "units").alias("core"),
            _block_count(F.max("units"), block_size).alias("core_blocks"),
            _block_count(F.sum("units") - F.max("units"), block_size).alias(
                "outer_blocks"
            ),
        )
        .filter(F.col("outer_blocks") > 0)
        .withColumn("costly", F.col("outer_blocks") > _MAX_CHEAP_BLOCKS)
    )
    buckets, num_costly = materialize_and_count(buckets, F.col("costly"))
    return lookup(seats, buckets, "cell"), num_costly


def _prune_by_jaccard_bound(
    seats: DataFrame, members: DataFrame, rule: MinHash
) -> DataFrame:
    """Keep only rows that could match another component in their bucket. No true match is lost.

    For such a pair, the intersection is at most one document's ``shared`` shingles, and the union
    contains all of that document's shingles plus the other document's ``private`` ones.
    """
    seats = seats.select("doc_id", "cell", "units", "component")
    texts = (
        seats.select("doc_id", "component")
        .distinct()
        .join(members["doc_id", "text"], "doc_id")
    )
    seats = materialize(seats.join(_count_shared_shingles(texts, rule), "doc_id"))
    min_private = seats.groupBy("cell").agg(F.min("private").alias("fewest"))
    min_union = F.col("shared") + F.col("private") + F.col("fewest")
    return lookup(seats, min_private, "cell").filter(
        100 * F.col("shared") >= rule.percent * min_union
    )


def _count_shared_shingles(texts: DataFrame, rule: MinHash) -> DataFrame:
    """Count each text's shingles found in other components (``shared``) or not (``private``)."""

    def compute_shingles(rows: pa.RecordBatch) -> dict:
        shingles, offsets = rule.sets(rows["text"])
        shingle_sets = to_list_array(shingles.view(np.int64), offsets)
        return {
            "doc_id": rows["doc_id"],
            "component": rows["component"],
            "shingles": shingle_sets,
        }

    schema = "doc_id long, component long, shingles array<long>"
    shingle_sets = materialize(map_slices(texts, compute_shingles, schema))
    postings = shingle_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = materialize(
        postings.groupBy("shingle").agg(is_shared).filter("crosses")
    )
    return (
        lookup(postings, shared_shingles, "shingle", "left")
        .groupBy("doc_id")
        .agg(
            F.count("crosses").alias("shared"),
            F.count_if(F.isnull("crosses")).alias("private"),
        )
    )


def _all_blocks(seats: DataFrame) -> DataFrame:
    """Assign block pairs covering all pairs in a bucket, except within its largest component."""
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_block = outer_blocks + _hash_to_block("core_blocks")
    num_other_blocks = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    block = F.when(in_core, core_block).otherwise(_hash_to_block("outer_blocks"))
    other_block = F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    return seats.withColumn("block", block).withColumn("other", other_block)


def _assign_tiles(seats: DataFrame, block_size: int) -> DataFrame:
    """Assign each row a ``tile``, the join key for a (``block``, ``other``) pair in its bucket.

    Most tiles have only two or three rows, so tiles are batched into a ``bundle`` for each task.
    """
    num_bundles = seats.agg(_block_count(F.sum("units"), block_size)).first()[0] or 1
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    tile = F.xxhash64("cell", low, high)
    return seats.select(
        F.pmod(tile, F.lit(num_bundles)).alias("bundle"),
        tile.alias("tile"),
        (F.col("block") == low).alias("probes"),
        (F.col("block") == high).alias("posted"),
        "component",
        "doc_id",
    )


def _colliding(tiles: DataFrame, members: DataFrame, rule: MinHash) -> DataFrame:
    with_signatures = lookup(
        tiles, members.select("doc_id", "prefix", "abridged"), "doc_id"
    )
    schema = "bundle long, doc_id long, component long, place long, partners array<int>"
    return with_signatures.groupBy("bundle").applyInArrow(
        lambda group: rule.collide(group), schema
    )


def _map_to_component_min(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest id in its connected component, omitting self-mappings."""
    nodes = connected_components(edges.distinct())
    min_ids = nodes.groupBy("label").agg(F.min("node").alias("component"))
    mapping = lookup(nodes, min_ids, "label").selectExpr("node AS doc_id", "component")
    return materialize(mapping.filter("doc_id <> component"))


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two id mappings. ``second`` must remap only ids that ``first`` left unchanged."""
    chained = lookup(first, second.toDF("component", "final"), "component", "left")
    return materialize(
        second.union(chained.select("doc_id", F.coalesce("final", "component")))
    )
