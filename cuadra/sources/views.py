"""Register DataFrames as temporary SQL views."""

from pyspark.sql import DataFrame


def define_view(df: DataFrame, name: str, *aliases: str) -> None:
    """Create or replace a temporary view and its aliases, which track later redefinitions of it."""
    if invalid_names := [view for view in (name, *aliases) if not view.isidentifier()]:
        raise ValueError(f"Not usable as view names: {invalid_names}")
    df.createOrReplaceTempView(name)
    for alias in aliases:
        df.sparkSession.sql(
            f"CREATE OR REPLACE TEMP VIEW `{alias}` AS SELECT * FROM `{name}`"
        )
