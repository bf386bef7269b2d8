"""Fixed-width text output: individual lines, and full reports with a header and totals."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import total
from cuadra.operators.ordered import add_row_number_per_key
from cuadra.operators.totals import union_with_label

_ELLIPSIS = "..."


@dataclass(frozen=True)
class Cell:
    """The format of one column. Values over ``width`` are truncated unless ``widens`` is set."""

    column: str
    width: int
    formatter: Callable[[Column], Column] | None = None
    missing: str = ""
    right_aligned: bool = False
    ellipsis: bool = False
    widens: bool = False

    def text(self, value: Column) -> Column:
        """Format the value as a string, without padding or truncation."""
        text = value.cast("string") if self.formatter is None else self.formatter(value)
        return F.coalesce(text, F.lit(self.missing))

    def padded(self) -> Column:
        """Return the formatted column value, padded or truncated to the field width."""
        text = self.text(F.col(self.column))
        if self.ellipsis:
            truncated = F.concat(
                F.substring(text, 1, self.width - len(_ELLIPSIS)), F.lit(_ELLIPSIS)
            )
            text = F.when(F.length(text) > self.width, truncated).otherwise(text)
        width = (
            F.greatest(F.length(text), F.lit(self.width)) if self.widens else self.width
        )
        return (F.lpad if self.right_aligned else F.rpad)(text, width, " ")

    def heading(self) -> str:
        """Return the uppercase column name, padded or truncated to exactly ``width`` characters."""
        name = self.column.upper()[: self.width]
        return name.rjust(self.width) if self.right_aligned else name.ljust(self.width)


@dataclass(frozen=True)
class Listing:
    """A report definition: title, headings, sorted rows, and a footer with row count and totals."""

    title: str
    layout: Sequence[Cell]
    order_by: Sequence[str]
    totals: Sequence[str] = ()


def fixed_width_line(layout: Sequence[Cell]) -> Column:
    """Concatenate the padded cells with single spaces, replacing line breaks with spaces."""
    line = F.concat_ws(" ", *(cell.padded() for cell in layout))
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def write_lines(df: DataFrame, layout: Sequence[Cell], path: str) -> None:
    """Write one line per row to a new directory of text files. Row order is not guaranteed."""
    df.select(fixed_width_line(layout)).write.text(path)


def write_listing(df: DataFrame, listing: Listing, path: str) -> None:
    """Write a listing to a new directory. Its part files form one document in file name order.

    The header and footer are sorted together with the data rows so executors can write in parallel.
    """
    headings = " ".join(cell.heading() for cell in listing.layout)
    separator = "-" * len(headings)
    header = [F.lit(text) for text in (listing.title, separator, headings, separator)]
    footer = [F.lit(separator), F.format_string("Total registros: %d", F.count("*"))]
    footer += [
        F.concat(F.lit(f"Total {cell.column.upper()}: "), cell.text(total(cell.column)))
        for cell in listing.layout
        if cell.column in listing.totals
    ]
    header_footer_df = df.agg(F.array(*header, *footer).alias("lines")).select(
        F.posexplode("lines").alias("_place", "_frame_line")
    )
    body_df = df.withColumn("_place", F.lit(len(header) - 0.5))
    (
        body_df.unionByName(header_footer_df, allowMissingColumns=True)
        .orderBy("_place", *map(F.asc_nulls_last, listing.order_by))
        .select(F.coalesce("_frame_line", fixed_width_line(listing.layout)))
        .write.text(path)
    )


def read_numbered_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the named listings as ``listing``, ``line_no`` (1-based) and ``text_line`` columns."""
    position_exprs = (
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() id",
    )
    listing_dfs = {
        name: spark.read.text(path).selectExpr("*", *position_exprs)
        for name, path in paths.items()
    }
    sort_cols = ["file_name", "file_block_start", "id"]
    lines_df = add_row_number_per_key(
        union_with_label(listing_dfs, "listing"), "listing", sort_cols, "line_no"
    )
    return lines_df.selectExpr("listing", "line_no", "value AS text_line")
