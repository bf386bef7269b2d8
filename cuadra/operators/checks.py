"""Checks for rows and keys that violate declared constraints. Empty strings are treated as null.

Key checks pre-aggregate row counts per value before shuffling, so a heavily skewed value costs no
more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of
from cuadra.functions.money import total
from cuadra.functions.text import empty_to_null
from cuadra.operators.constraints import (
    Constraint,
    ForeignKey,
    Limit,
    PrimaryKey,
    RowRule,
    TableLoader,
    Unique,
)
from cuadra.operators.skew import fits_broadcast, lookup
from cuadra.operators.totals import union_tables
from cuadra.runtime.scratch import materialize

REASONS_COLUMN = "reasons"
DUPLICATE = "DUPLICATE"

RowConstraints = (
    Sequence[RowRule | ForeignKey] | Mapping[str, Sequence[RowRule | ForeignKey]]
)
"""A sequence of constraints reported by name, or a mapping of groups reported by group name."""


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns({name: empty_to_null(name) for name in string_cols})


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none hold."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return empty_to_null(F.concat_ws(",", *names))


def validate_rows(
    df: DataFrame,
    constraints: RowConstraints,
    load_table: TableLoader,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reasons`` column listing all constraints a row violates, or null for a valid row.

    Foreign keys are resolved with :func:`lookup`, which documents ``keys_like``.
    """
    checked_df = nullify_empty_strings(df)
    probe_df = df if keys_like is None else keys_like
    if not isinstance(constraints, Mapping):
        constraints = {constraint.name: [constraint] for constraint in constraints}
    violations: dict[str, list[Column]] = {name: [] for name in constraints}
    named_constraints = [
        (name, constraint)
        for name, group in constraints.items()
        for constraint in group
    ]
    for index, (name, constraint) in enumerate(named_constraints):
        if isinstance(constraint, ForeignKey):
            value = F.col(constraint.column)
            found_col = f"_found_{index}"
            checked_df = lookup(
                checked_df.withColumn("_key", value),
                constraint.parent_keys(load_table)
                .toDF("_key")
                .withColumn(found_col, F.lit(True)),
                "_key",
                "left",
                keys_like=probe_df.select(value.alias("_key")),
                broadcast_limit=constraint.broadcast_limit,
            )
            violations[name].append(value.isNotNull() & F.col(found_col).isNull())
        else:
            violations[name].append(constraint.broken())
    reasons = concat_matching_names(
        {name: any_of(conditions) for name, conditions in violations.items()}
    )
    return checked_df.select(*df.columns, reasons.alias(REASONS_COLUMN))


def reject_repeats(screened: DataFrame, unique: str, entered: str) -> DataFrame:
    """Flag duplicates of ``unique`` among valid rows, accepting the one with the lowest ``entered``.

    The others get the reason DUPLICATE, and the accepted row's ``entered`` in ``duplicate_of``.
    Null values and invalid rows are excluded from duplicate detection.
    """
    screened = materialize(screened)
    is_valid = F.isnull(REASONS_COLUMN)
    first_occurrences = (
        screened.filter(is_valid & F.col(unique).isNotNull())
        .groupBy(unique)
        .agg(F.min(entered).alias("_first"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    is_duplicate = is_valid & (F.col(entered) > F.col("_first"))
    return lookup(screened, first_occurrences, unique, "left").select(
        *screened.drop(REASONS_COLUMN).columns,
        F.when(is_duplicate, F.col("_first")).alias("duplicate_of"),
        F.when(is_duplicate, DUPLICATE)
        .otherwise(F.col(REASONS_COLUMN))
        .alias(REASONS_COLUMN),
    )


def find_rule_violations(
    df: DataFrame, keys: Sequence[str], rules: Sequence[RowRule]
) -> DataFrame:
    """Return one row per rule and violating row, deduplicated, from a single scan.

    The output has the ``keys``, ``rule_name`` and ``column_name``. For a :class:`Limit`, the
    ``allowed`` and ``actual`` values are also populated.
    """

    def build_rule_result(rule: RowRule) -> Column:
        allowed, actual = (
            (rule.allowed, rule.actual()) if isinstance(rule, Limit) else (None, None)
        )
        return F.struct(
            rule.broken().alias("_broken"),
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.column).alias("column_name"),
            F.lit(allowed).cast("long").alias("allowed"),
            F.lit(actual).cast("long").alias("actual"),
        )

    return (
        nullify_empty_strings(df)
        .filter(any_of(rule.broken() for rule in rules))
        .select(*keys, F.inline(F.array(*map(build_rule_result, rules))))
        .filter("_broken")
        .drop("_broken")
        .distinct()
    )


def find_invalid_keys(df: DataFrame, primary_key: PrimaryKey) -> DataFrame:
    """Return invalid key values with ``row_count`` and ``problem`` (NULL_KEY or REPEATED_KEY)."""
    has_null = any_of(F.col(column).isNull() for column in primary_key.columns)
    return (
        _count_rows_per_value(df.select(*primary_key.columns))
        .filter(has_null | (F.col("row_count") > 1))
        .withColumn("problem", F.when(has_null, "NULL_KEY").otherwise("REPEATED_KEY"))
    )


def find_duplicate_values(df: DataFrame, unique: Unique) -> DataFrame:
    """Return each ``repeated_value`` of a unique key with its ``row_count``, ignoring nulls.

    The value is a string, with the parts of a composite key separated by commas.
    """
    key_parts = (F.col(name).cast("string") for name in unique.names)
    return (
        _count_rows_per_value(df.filter(unique.among).select(*unique.names))
        .dropna()
        .filter(F.col("row_count") > 1)
        .select(F.concat_ws(",", *key_parts).alias("repeated_value"), "row_count")
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: ForeignKey, load_table: TableLoader
) -> DataFrame:
    """Return each ``missing_key`` that is absent from the parent table, with its ``row_count``."""
    child_keys = df.select(F.col(foreign_key.column).alias("missing_key"))
    parent_keys = foreign_key.parent_keys(load_table).toDF("missing_key")
    if fits_broadcast(parent_keys, foreign_key.broadcast_limit):
        orphans = _count_rows_per_value(
            child_keys.join(F.broadcast(parent_keys), "missing_key", "left_anti")
        )
    else:
        orphans = _count_rows_per_value(child_keys).join(
            parent_keys, "missing_key", "left_anti"
        )
    return orphans.filter(F.col("missing_key").isNotNull())


def find_orphan_rows(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the rows whose non-null ``parent_key`` matches no ``key`` in the same table."""
    children = df.select(key, parent_key).filter(F.col(parent_key).isNotNull())
    parents = df.select(F.col(key).alias(parent_key))
    return lookup(children, parents, parent_key, "left_anti").select(key, parent_key)


def find_subtype_conflicts(
    df: DataFrame, key: str, subtypes: Sequence[str], *, mandatory: bool = False
) -> DataFrame:
    """Return rows with several mutually exclusive subtype structs set, or none if ``mandatory``."""
    subtype_flags = {name: F.col(name).isNotNull() for name in sorted(subtypes)}
    count = sum(flag.cast("long") for flag in subtype_flags.values())
    return df.filter(count != 1 if mandatory else count > 1).select(
        key,
        count.alias("subtype_count"),
        concat_matching_names(subtype_flags).alias("subtypes"),
    )


def audit_constraints(
    df: DataFrame, constraints: Sequence[Constraint], load_table: TableLoader
) -> DataFrame:
    """Report the number of violating rows and the status of each constraint on a table.

    All row rules share one scan, and each key check reads only its own columns.
    """

    def build_report_row(constraint: Constraint, violations: Column) -> Column:
        return F.struct(
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.kind).alias("constraint_type"),
            violations.alias("violations"),
        )

    def summarise(table: DataFrame, *report_rows: Column) -> DataFrame:
        return table.agg(F.array(*report_rows).alias("lines")).select(F.inline("lines"))

    def find_key_violations(constraint: PrimaryKey | Unique | ForeignKey) -> DataFrame:
        if isinstance(constraint, PrimaryKey):
            return find_invalid_keys(df, constraint)
        if isinstance(constraint, Unique):
            return find_duplicate_values(df, constraint)
        return find_orphan_keys(df, constraint, load_table)

    row_rules = [rule for rule in constraints if isinstance(rule, RowRule)]
    key_constraints = [key for key in constraints if not isinstance(key, RowRule)]
    reports = [
        summarise(find_key_violations(key), build_report_row(key, total("row_count")))
        for key in key_constraints
    ]
    if row_rules:
        rule_counts = (
            build_report_row(rule, F.count_if(rule.broken())) for rule in row_rules
        )
        reports.append(summarise(nullify_empty_strings(df), *rule_counts))
    status = F.when(F.col("violations") == 0, "OK").otherwise("VIOLATED")
    return union_tables(reports).withColumn("status", status)


def _count_rows_per_value(df: DataFrame) -> DataFrame:
    return (
        nullify_empty_strings(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("row_count"))
    )
