"""Tables range-partitioned by key, so that an upsert rewrites only the affected partitions.

Each range spans its minimum to maximum key and is split evenly when it exceeds the size limit.
Keys outside all existing ranges go into new ranges. As a result, a batch of monotonically
increasing keys rewrites nothing regardless of its size, and sparse keys create no more partitions
than dense ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.arrays import count_leading_matches, long_array_literal
from cuadra.operators.changes import upsert_by_key
from cuadra.operators.ordered import add_row_index
from cuadra.sources.store import Release, collect_partitions

KEYS_PER_RANGE = 1_000_000

Ranges = list[Sequence[int]]
"""The inclusive minimum and maximum key of each range, in ascending order."""


class KeyedTable:
    """A table in a release with one row per integer ``key`` and one partition per key range.

    Each partition written contains at most ``keys_per_range`` rows.
    """

    def __init__(
        self, release: Release, name: str, key: str, keys_per_range: int
    ) -> None:
        self._release = release
        self._name = name
        self._key = key
        self._keys_per_range = keys_per_range
        self._mark = f"{name} key ranges"

    def near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that cover the keys in ``df``. Empty before the first write."""
        if self._mark not in self._release.marks:
            return self._release.read_or_empty(self._name, like=df)
        partitions = collect_partitions(df, self._part(self._release.marks[self._mark]))
        return self._release.read_parts(self._name, partitions, like=df)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by rewriting the affected partitions. ``updates_df`` is read several times.

        A table stored with a different layout is range-partitioned on its first upsert.
        """
        release = self._release
        ranges = self._release.marks.get(self._mark, [])
        affected_partitions, merged_df = set(), updates_df
        if self._name in release.tables:
            affected_partitions = collect_partitions(updates_df, self._part(ranges))
            if not affected_partitions:
                return
            if self._mark in release.marks:
                existing_df = release.read_parts(
                    self._name, affected_partitions, like=updates_df
                )
            else:
                existing_df = release.read(self._name)
                del release.tables[self._name]
            merged_df = upsert_by_key(existing_df, updates_df, [self._key])
        unchanged_ranges = [
            (low, high) for low, high in ranges if str(low) not in affected_partitions
        ]
        new_ranges = self._divide(merged_df.select(self._key), unchanged_ranges)
        partition_expr = self._part(new_ranges)
        release.replace_parts(
            self._name,
            merged_df.repartition(partition_expr),
            partition_expr,
            affected_partitions,
        )
        release.marks[self._mark] = sorted(unchanged_ranges + new_ranges)

    def _divide(self, keys_df: DataFrame, unchanged_ranges: Ranges) -> Ranges:
        """Split the keys into evenly sized ranges that do not overlap ``unchanged_ranges``."""
        range_stats = self._measure(
            keys_df,
            _count_boundaries_reached([low for low, _ in unchanged_ranges], self._key),
        )
        if any(count > self._keys_per_range for _, _, count in range_stats):
            start_indices, offset = [], 0
            for _, _, count in range_stats:
                num_splits = math.ceil(count / self._keys_per_range)
                start_indices += [
                    offset + count * i // num_splits for i in range(num_splits)
                ]
                offset += count
            indexed_df = add_row_index(keys_df, [self._key], "_place")
            range_stats = self._measure(
                indexed_df, _count_boundaries_reached(start_indices, "_place")
            )
        return [(low, high) for low, high, _ in range_stats]

    def _measure(
        self, keys_df: DataFrame, group_expr: Column
    ) -> list[tuple[int, int, int]]:
        """Collect the min key, max key and row count of each group (at most one group per range)."""
        stats_df = keys_df.groupBy(group_expr).agg(
            F.min(self._key), F.max(self._key), F.count("*")
        )
        return sorted(row[1:] for row in stats_df.collect())

    def _part(self, ranges: Ranges) -> Column:
        """Return the lower bound of the row's key range as a string, or null if no range matches."""
        lower_bounds = [low for low, _ in ranges]
        upper_bounds = [high for _, high in ranges]
        range_index = _count_boundaries_reached(lower_bounds, self._key) - 1
        in_range = F.col(self._key) <= F.get(
            long_array_literal(upper_bounds), range_index
        )
        return F.when(
            in_range,
            F.get(long_array_literal(lower_bounds), range_index).cast("string"),
        )


def _count_boundaries_reached(boundaries: Sequence[int], column: str) -> Column:
    return count_leading_matches(
        long_array_literal(boundaries), lambda boundary: boundary <= F.col(column)
    )
