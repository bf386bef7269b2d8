"""Read and write delimited UTF-8 files. Values round-trip, except that empty strings become null.

The files are standard CSV with a header, dates like ``31/12/2025`` and doubled quotes. Line breaks
inside a value are percent-encoded so that each record is a single line. This keeps large files
splittable and prevents a malformed record from corrupting the records that follow it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "dd/MM/yyyy",
    "timestampNTZFormat": "dd/MM/yyyy HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Escape the percent sign first to avoid double-encoding the other escape sequences.
_ESCAPE_SEQUENCES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a new directory of CSV files."""
    _replace_in_string_columns(df, _ESCAPE_SEQUENCES).write.options(**_CSV_OPTIONS).csv(
        path, emptyValue=""
    )


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, keeping malformed records.

    The added ``unreadable_record`` column holds the line if it is malformed, and null otherwise.
    """
    raw_df = (
        spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
        .options(
            **_CSV_OPTIONS,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        .csv(path)
    )
    return _replace_in_string_columns(
        raw_df, [(escaped, char) for char, escaped in reversed(_ESCAPE_SEQUENCES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        name: F.col(name)
        for name, dtype in df.drop(CORRUPT_RECORD_COLUMN).dtypes
        if dtype == "string"
    }
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)
