"""Streaming processing of reward requests."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.skew import prefilter_by_keys
from cuadra.operators.totals import Metrics
from cuadra.plans.lending.rewards import (
    REWARD_RATE,
    get_eligible_customers,
    match_requests,
    with_reward,
)
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import temporary_table
from cuadra.sources.extracts import Extracts
from cuadra.sources.keyed import KEYS_PER_RANGE, KeyedTable
from cuadra.sources.store import Release, Store
from cuadra.streaming.runner import BATCH_BYTES, run_stream


def follow_reward_requests(
    source: Extracts,
    target: Store,
    *,
    rate: Decimal = REWARD_RATE,
    keys_per_range: int = KEYS_PER_RANGE,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> Metrics:
    """Upsert ``rewards`` by customer, and append to ``served_requests`` and ``unserved_requests``.

    A repeat request increments the request count and updates the customer's existing reward; it
    never creates a second one.
    """

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        matched_df = match_requests(batch_df, get_eligible_customers(source))
        served_df, _ = release.split(
            matched_df, "reason", "served_requests", "unserved_requests", append=True
        )
        counts_df = served_df.selectExpr(
            "nro_cliente",
            "1L AS requests",
            "id_solicitud AS last_request",
            "fecha_registro AS last_request_at",
        )
        rewards = KeyedTable(release, "rewards", "nro_cliente", keys_per_range)
        customer_keys_df = served_df.select("nro_cliente").distinct()
        existing_df = rewards.near(counts_df).join(
            customer_keys_df, "nro_cliente", "left_semi"
        )
        counts_df = _merge_request_counts(
            counts_df.unionByName(existing_df.select(*counts_df.columns))
        )
        loans_df = prefilter_by_keys(
            source.table("credito_cliente"), served_df, "nro_cliente"
        )
        with temporary_table(
            with_reward(counts_df, loans_df, rate), source.spark
        ) as updates_df:
            rewards.upsert(updates_df)

    requests_df = source.stream("solicitud_cliente", batch_bytes)
    return run_stream("rewards", requests_df, target, process_batch, every)


def stream_loyalty_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available requests and return each customer's reward and served request count."""
    rewards_df = trial_run(follow_reward_requests, spark, data_dir).read("rewards")
    return rewards_df.drop("last_request_at")


def _merge_request_counts(counts_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_request_at", "last_request"))
    return counts_df.groupBy("nro_cliente").agg(
        F.sum("requests").alias("requests"),
        latest["last_request"].alias("last_request"),
        latest["last_request_at"].alias("last_request_at"),
    )
