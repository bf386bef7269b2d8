"""Export and import visits as delimited text for exchange with other systems."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators.totals import Metrics
from cuadra.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from cuadra.sources.extracts import Extracts
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.store import PublishRefused, Store

log = logging.getLogger(__name__)


def export_visits(source: Extracts, target: Store) -> Metrics:
    """Overwrite the ``visits_text`` export with all source visit rows."""
    visits = source.table("atencion")
    with target.release() as release:
        folder = release.new_folder("visits_text")
        write_delimited(visits, folder)
    return {"folder": folder, "exported": visits.count()}


def import_visits(target: Store, *, folder: str, exported: int) -> Metrics:
    """Overwrite ``visits`` and ``unreadable_visits`` from a folder of delimited files.

    Raises ``PublishRefused`` if the total record count does not match ``exported``.
    """
    records = read_delimited(target.spark, folder, SCHEMAS["atencion"])
    with target.release() as release:
        release.split(records, CORRUPT_RECORD_COLUMN, "visits", "unreadable_visits")
        loaded_count = release.figures["visits"]["row_count"]
        corrupt_count = release.figures["unreadable_visits"]["row_count"]
        metrics = {
            "exported": exported,
            "loaded": loaded_count,
            "unreadable": corrupt_count,
        }
        if loaded_count + corrupt_count != exported:
            raise PublishRefused(
                release, "The files do not hold the exported records", **metrics
            )
    if corrupt_count:
        log.warning("%d records cannot be read; see unreadable_visits.", corrupt_count)
    return metrics


def visit_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip visits through delimited text; the only change is empty strings becoming null."""
    target = Store.scratch(spark)
    import_visits(target, **export_visits(Extracts(spark, data_dir), target))
    return target.read("visits")
