"""Dry-run a job to inspect its output tables."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from cuadra.operators.totals import Metrics
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Snapshot, Store

log = logging.getLogger(__name__)


def trial_run(
    job: Callable[..., Metrics], spark: SparkSession, data_dir: str, **parameters: Any
) -> Snapshot:
    """Run a job against a scratch store and return its output, even if publishing is refused."""
    target = Store.scratch(spark)
    try:
        metrics = job(Extracts(spark, data_dir), target, **parameters)
    except PublishRefused as exc:
        log.warning("%s published nothing. %s", job.__name__, exc)
        return exc.draft
    log.info("%s: %s", job.__name__, metrics)
    return target.current()
