"""Shards of nearly equal size, by sampled splitters. Only built-in functions touch the rows.

Records are ordered by a hash of their key, then by id. A size-weighted sample gives splitters for
many more ranges than there are shards. The ranges are measured exactly, the overfull ones are
sampled and split again, and runs of neighbouring ranges become the shards. Only samples and one
row per range are collected, and no task has to order more than a range.

A heavy key fills several ranges, which go to one shard together. Such bundles are dealt first,
wherever they fit, and the other ranges fill up around them.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cuadra.functions.arrays import long_array_literal
from cuadra.llm.corpus import deduplicate_by_key, uniform
from cuadra.runtime.scratch import materialize

Splitter = tuple[int, int]

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_SAMPLES_PER_RANGE = 8


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    size: Column,
    key: Column,
    id_column: str = "doc_id",
    carry: Sequence[Column] = (),
    ranges_per_shard: int = 64,
) -> DataFrame:
    """The id and ``size`` of each record, what is to ``carry``, its ``shard`` and ``slot`` there.

    Records with equal keys are neighbours, and lie in one shard unless together they are larger
    than the mean shard. A shard misses that mean by at most two ranges and one record, as long as
    there are light keys to fill up with. Slots count from 0 without gaps.

    A null size counts as 0 and a null key is a key like any other. Rows without an id are left out,
    and of rows that share one the largest stands, then the one that carries the greater values.
    With very few records, some shards stay empty. A record is never cut, however large. Other
    columns are ignored, and an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    measured = records.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        *([F.struct(*carry).alias("carried")] if carry else []),
        F.xxhash64(key).alias("hash"),
    )
    measured = deduplicate_by_key(materialize(measured), "id", "size")
    splitters, ranges = _compute_balanced_ranges(measured, shards * ranges_per_shard)
    shard_of, first_slot = _assign_ranges_to_shards(ranges, splitters, shards)
    place = F.row_number().over(Window.partitionBy("range").orderBy("hash", "id")) - 1
    return _add_range_index(measured, splitters).select(
        F.col("id").alias(id_column),
        "size",
        *(["carried.*"] if carry else []),
        long_array_literal(shard_of)[F.col("range")].cast("int").alias("shard"),
        (long_array_literal(first_slot)[F.col("range")] + place).alias("slot"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new folder with one subfolder per shard; each file holds its rows in slot order."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _compute_balanced_ranges(
    records: DataFrame, wanted: int
) -> tuple[list[Splitter], list[Row]]:
    """The lower end of each range, and the measures of those that hold records."""
    splitters = [(_LOWEST, _LOWEST)]
    for attempt in count():
        placed = _add_range_index(records, splitters)
        sizes = F.sum("size").alias("size"), F.max("size").alias("largest")
        ranges = sorted(
            placed.groupBy("range").agg(*sizes, F.count("*").alias("rows")).collect()
        )
        target = max(sum(row.size for row in ranges) / wanted, 1)
        overfull = [row.range for row in ranges if row.size - row.largest > 2 * target]
        if not overfull:
            return splitters, ranges
        # The chances add up to no more than _SAMPLES_PER_RANGE for each wanted range.
        unit = target / _SAMPLES_PER_RANGE
        drawn = uniform("id", F.lit(attempt)) * unit < F.col("size")
        sample = placed.filter(drawn & F.col("range").isin(overfull))
        sample = sorted(sample.select("range", "hash", "id", "size").collect())
        for number, rows in groupby(sample, lambda row: row.range):
            splitters += _compute_splitters(list(rows), splitters[number], target, unit)
        # A key that is cut has its ranges to itself.
        cut = {key for key, first_id in splitters if first_id > _LOWEST}
        around = {
            (min(key + step, _HIGHEST), _LOWEST) for key in cut for step in (0, 1)
        }
        splitters = sorted({*splitters, *around})


def _compute_splitters(
    sample: list[Row], lower: Splitter, target: float, unit: float
) -> list[Splitter]:
    """A splitter after every ``target`` of estimated size. The first in a key goes before it."""
    splitters, filled = [lower], 0.0
    for row in sample:
        if filled >= target:
            splitters.append(
                (row.hash, row.id if row.hash == splitters[-1][0] else _LOWEST)
            )
            filled = 0
        filled += max(row.size, unit)
    return splitters[1:]


def _assign_ranges_to_shards(
    ranges: list[Row], splitters: list[Splitter], shards: int
) -> tuple[list[int], list[int]]:
    """Per range, its shard and the slot of its first record."""
    shard_of = [0] * len(splitters)
    first_slot = [0] * len(splitters)
    taken = [0] * shards
    mean = max(_total_size(ranges), 1) / shards
    bundles = []
    for _, of_key in groupby(ranges, lambda row: splitters[row.range][0]):
        own = list(of_key)
        bundles += [own] if _total_size(own) <= mean else [[row] for row in own]
    filled = 0
    for bundle in _iter_in_packing_order(bundles, mean):
        shard = min(int((filled + _total_size(bundle) / 2) / mean), shards - 1)
        filled += _total_size(bundle)
        for row in bundle:
            shard_of[row.range], first_slot[row.range] = shard, taken[shard]
            taken[shard] += row.rows
    return shard_of, first_slot


def _iter_in_packing_order(
    bundles: list[list[Row]], mean: float
) -> Iterator[list[Row]]:
    """Single ranges in order, and before them the largest other bundle that fits in the shard."""
    singles = [bundle for bundle in reversed(bundles) if len(bundle) == 1]
    waiting = sorted((bundle for bundle in bundles if len(bundle) > 1), key=_total_size)
    filled = 0
    while singles or waiting:
        fitting = bisect_right(waiting, mean - filled % mean, key=_total_size)
        bundle = waiting.pop(fitting - 1) if fitting or not singles else singles.pop()
        filled += _total_size(bundle)
        yield bundle


def _total_size(ranges: list[Row]) -> int:
    return sum(row.size for row in ranges)


def _add_range_index(records: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Add the number of the last splitter that is not above the record, by binary search."""
    hashes, ids = (long_array_literal(values) for values in zip(*splitters))
    steps = long_array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    )

    def advance(low: Column, step: Column) -> Column:
        its_hash = F.get(hashes, low + step)
        its_id = F.get(ids, low + step)
        tie = (its_hash == F.col("hash")) & (its_id <= F.col("id"))
        return F.when((its_hash < F.col("hash")) | tie, low + step).otherwise(low)

    return records.withColumn(
        "range", F.aggregate(steps, F.lit(0).cast("long"), advance)
    )
