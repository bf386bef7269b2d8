"""Batch and streaming readers for the raw extracts used by every job and report."""

from pyspark.sql import DataFrame, SparkSession

from cuadra.runtime.files import HadoopPath
from cuadra.sources.catalog import Catalog
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.views import define_view


class Extracts:
    """A directory with one Parquet dataset, ``<table>.parquet``, for each declared table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
        # The file source requires a directory or a glob; the braces make a single file a glob too.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        if not HadoopPath(self.spark, pattern).matches():
            raise FileNotFoundError(f"{self.folder}/{name}.parquet")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .option(
                "maxFileAge", "36500d"
            )  # By default, files with old timestamps are skipped.
            .parquet(pattern)
        )

    def define_views(self) -> None:
        """Register each existing extract as a temporary view named after its table."""
        existing_files = HadoopPath(self.spark, f"{self.folder}/*.parquet").matches()
        for name in SCHEMAS:
            if f"{name}.parquet" in existing_files:
                define_view(self.table(name), name)

    @property
    def catalog(self) -> Catalog:
        """The code-to-name lookup catalog, reloaded on each access."""
        return Catalog(self.table("catalogo"))
