"""Lossless decomposition of a denormalized table along a functional dependency."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of
from cuadra.operators.checks import concat_matching_names
from cuadra.operators.skew import lookup
from cuadra.operators.totals import Metrics

CONFLICTS = "conflicts"


@dataclass(frozen=True)
class FunctionalDependency:
    """Rows with the same ``key`` must agree on the ``determined`` columns; null counts as a value.

    The determined columns go to an entity table. The rest go to a bridge table along with the key.
    """

    key: str
    determined: Sequence[str]

    def entities(self, df: DataFrame) -> DataFrame:
        """Aggregate distinct rows to one per key, with its ``conflicts`` or else its shared values.

        ``source_rows`` and ``bridge_rows`` count the key's input rows and bridge table rows. A null
        key is reported as a conflict on the key column. Rows are pre-aggregated before the shuffle.
        """

        def has_conflict(name: str) -> Column:
            is_partly_null = F.count(name).between(1, F.count("*") - 1)
            return is_partly_null | (F.min(name) < F.max(name))

        conflict_checks = {self.key: F.isnull(self.key)} | {
            name: has_conflict(name) for name in self.determined
        }
        is_consistent = concat_matching_names(conflict_checks).isNull()
        return df.groupBy(self.key).agg(
            concat_matching_names(conflict_checks).alias(CONFLICTS),
            *(
                F.when(is_consistent, F.min(name)).alias(name)
                for name in self.determined
            ),
            F.count("*").alias("source_rows"),
            F.when(is_consistent, F.count_if(self._is_bridged(df)))
            .otherwise(0)
            .alias("bridge_rows"),
        )

    def with_conflicts(self, df: DataFrame, entities: DataFrame) -> DataFrame:
        """Return the bridge and quarantine rows; ``conflicts`` is set only on quarantine rows."""
        conflicting_keys = entities.filter(F.col(CONFLICTS).isNotNull()).select(
            self.key, CONFLICTS
        )
        conflicts = F.when(F.isnull(self.key), self.key).otherwise(F.col(CONFLICTS))
        flagged_df = lookup(df, conflicting_keys, self.key, "left").withColumn(
            CONFLICTS, conflicts
        )
        return flagged_df.filter(F.col(CONFLICTS).isNotNull() | self._is_bridged(df))

    def discrepancies(
        self,
        source: DataFrame,
        entities: DataFrame,
        bridge: DataFrame,
        quarantine: DataFrame,
    ) -> Metrics:
        """Reconcile the output with the source, counting ``lost`` and ``surplus`` rows.

        A source row with no values for the bridge table is accounted for by its entity row alone.
        """
        reconstructed_df = entities.join(bridge, self.key).unionByName(
            quarantine.drop(CONFLICTS)
        )
        tagged_df = source.withColumn("_source", F.lit(1))
        for name, df in {"_stored": reconstructed_df, "_entity": entities}.items():
            tagged_df = tagged_df.unionByName(
                df.withColumn(name, F.lit(1)), allowMissingColumns=True
            )
        count_exprs = (
            F.count(name).alias(name) for name in ("_source", "_stored", "_entity")
        )
        counts_df = tagged_df.groupBy(*source.columns).agg(*count_exprs)
        metrics_df = counts_df.selectExpr(
            "count_if(_source > 0 AND _stored + _entity = 0) AS lost",
            "count_if(_stored > least(_source, 1) OR _entity > 1) AS surplus",
        )
        return metrics_df.first().asDict()

    def _is_bridged(self, df: DataFrame) -> Column:
        bridge_cols = df.drop(self.key, *self.determined).columns
        return any_of(F.col(name).isNotNull() for name in bridge_cols)
