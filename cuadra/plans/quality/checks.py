"""Data quality checks for the raw extracts, parameterized by table and constraint.

Value checks use only the latest revision of each sale; key checks use every stored row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import checks
from cuadra.operators.constraints import (
    Constraint,
    ForeignKey,
    PrimaryKey,
    RowRule,
    Unique,
)
from cuadra.operators.totals import union_tables, union_with_label
from cuadra.plans.quality import rules
from cuadra.plans.retail.revisions import get_latest_sales
from cuadra.sources.extracts import Extracts

RulesByTable = Mapping[str, Sequence[RowRule]]


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: RulesByTable = rules.REQUIRED_COLUMNS,
) -> DataFrame:
    """Return the table, column and row key of each required value that is null or empty."""
    violations = _find_rule_violations(Extracts(spark, data_dir), constraints)
    return violations.select("table_name", "column_name", "row_key")


def check_rule(
    spark: SparkSession, data_dir: str, *, constraints: RulesByTable = rules.VALUE_RULES
) -> DataFrame:
    """Return range and allowed-value violations, one per row and rule."""
    violations = _find_rule_violations(Extracts(spark, data_dir), constraints)
    return violations.select("rule_name", "table_name", "row_key")


def check_column_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: RulesByTable = rules.COLUMN_LIMITS,
) -> DataFrame:
    """Return the values that exceed their column's maximum length or number of digits."""
    violations = _find_rule_violations(Extracts(spark, data_dir), constraints)
    return violations.select(
        "table_name", "column_name", "row_key", "allowed", "actual"
    )


def check_primary_key(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Mapping[str, PrimaryKey] = rules.PRIMARY_KEYS,
) -> DataFrame:
    """Return null or duplicate primary keys, as ``key_1``, ``key_2``, etc., with row counts."""
    source = Extracts(spark, data_dir)
    max_key_columns = max(len(key.columns) for key in constraints.values())

    def check_table(table: str, key: PrimaryKey) -> DataFrame:
        key_columns = [
            *map(F.col, key.columns),
            *[F.lit(None)] * (max_key_columns - len(key.columns)),
        ]
        aliased_columns = (
            column.alias(f"key_{index}") for index, column in enumerate(key_columns, 1)
        )
        invalid_keys = checks.find_invalid_keys(source.table(table), key)
        return invalid_keys.select(*aliased_columns, "problem", "row_count")

    return union_with_label(
        {t: check_table(t, key) for t, key in constraints.items()}, "table_name"
    )


def check_unique(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Mapping[str, Sequence[Unique]] = rules.UNIQUE_COLUMNS,
) -> DataFrame:
    """Return the duplicate values in each column with a unique constraint."""
    source = Extracts(spark, data_dir)
    return union_tables(
        _with_table_and_column(
            table,
            key.column,
            checks.find_duplicate_values(_read_valid_rows(source, table), key),
        )
        for table, keys in constraints.items()
        for key in keys
    )


def check_foreign_key(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Mapping[str, Sequence[ForeignKey]] = rules.FOREIGN_KEYS,
) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count."""
    source = Extracts(spark, data_dir)
    return union_tables(
        _with_table_and_column(
            table,
            key.column,
            checks.find_orphan_keys(source.table(table), key, source.table),
        )
        for table, keys in constraints.items()
        for key in keys
    )


def check_self_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose supervisor is missing from the employee table."""
    employees = Extracts(spark, data_dir).table("empleado")
    return checks.find_orphan_rows(employees, "id_emp", "id_supervisor")


def check_exclusive_subtypes(
    spark: SparkSession, data_dir: str, *, mandatory: bool = False
) -> DataFrame:
    """Return the employees with multiple exclusive subtypes, or with none if ``mandatory``."""
    employees = Extracts(spark, data_dir).table("empleado")
    return checks.find_subtype_conflicts(
        employees, "id_emp", rules.STAFF_SUBTYPES, mandatory=mandatory
    )


def constraint_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Mapping[str, Sequence[Constraint]] = rules.AUDITED_CONSTRAINTS,
) -> DataFrame:
    """Return the violation count and status of every declared constraint."""
    source = Extracts(spark, data_dir)
    audits = {
        table: checks.audit_constraints(
            source.table(table), table_constraints, source.table
        )
        for table, table_constraints in constraints.items()
    }
    sort_columns = ("table_name", "constraint_type", "column_name")
    return union_with_label(audits, "table_name").orderBy(*sort_columns)


def _read_valid_rows(source: Extracts, table: str) -> DataFrame:
    return get_latest_sales(source) if table == "venta" else source.table(table)


def _find_rule_violations(source: Extracts, constraints: RulesByTable) -> DataFrame:
    violations_by_table = {}
    for table, table_rules in constraints.items():
        df = source.table(table)
        if table == "venta":
            # Validate all revisions before the join to avoid shuffling the wide rows.
            join_keys = ["folio", "revision"]
            latest_revisions = get_latest_sales(source).select(*join_keys)
            violations = checks.find_rule_violations(df, join_keys, table_rules).join(
                latest_revisions, join_keys
            )
        else:
            violations = checks.find_rule_violations(df, df.columns[:1], table_rules)
        violations_by_table[table] = violations.drop("revision").withColumnRenamed(
            df.columns[0], "row_key"
        )
    return union_with_label(violations_by_table, "table_name")


def _with_table_and_column(table: str, column: str, violations: DataFrame) -> DataFrame:
    label_columns = (
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
    )
    return violations.select(*label_columns, "*")
