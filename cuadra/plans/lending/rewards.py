"""Borrower rewards: a percentage of the customer's total requested credit, granted on request.

Requests identify the customer by a free-text name. Unmatched and ambiguous requests are reported
without blocking the rest of the batch.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import decimal_literal, round_to_integer
from cuadra.functions.text import normalize_text, full_name, format_tax_id
from cuadra.operators.joins import (
    FOUND,
    NOT_FOUND,
    join_child_totals,
    join_unique_match,
)
from cuadra.operators.skew import prefilter_by_keys
from cuadra.operators.spelling import join_fuzzy_match
from cuadra.operators.totals import Metrics, control_totals
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize, temporary_table
from cuadra.sources.extracts import Extracts
from cuadra.sources.keyed import KEYS_PER_RANGE, KeyedTable
from cuadra.sources.store import Store

REWARD_REQUEST = "PREMIO"
REWARD_RATE = Decimal("0.03")


def get_eligible_customers(source: Extracts) -> DataFrame:
    """Return customers with a known customer type, formatted for the rewards table."""
    return source.catalog.named(
        source.table("cliente"), customer_type="cod_tipo_cliente"
    ).select(
        "nro_cliente",
        format_tax_id("numrun", "dvrun").alias("rut"),
        full_name(*FULL_NAME_COLUMNS).alias("full_name"),
        "customer_type",
    )


def match_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each reward request to a single customer, setting ``reason`` if that fails.

    The input name must equal a customer's upper-cased full name; it is not trimmed or corrected.
    """
    reward_requests = requests.filter(F.col("tipo") == REWARD_REQUEST)
    customer_names = customers.select(
        F.upper("full_name").alias("nombre"), "nro_cliente"
    )
    matches = join_unique_match(
        reward_requests.select("id_solicitud", "fecha_registro", "nombre"),
        customer_names,
        "nombre",
        "nro_cliente",
    )
    return matches.withColumn("reason", F.nullif("status", F.lit(FOUND)))


def with_reward(customers: DataFrame, loans: DataFrame, rate: Decimal) -> DataFrame:
    """Add the all-time ``total_credit`` and the ``reward``, both rounded to whole pesos."""
    totals = join_child_totals(
        customers,
        loans,
        "nro_cliente",
        total_credit=round_to_integer(F.sum("monto_solicitado")),
    )
    return totals.withColumn(
        "reward",
        round_to_integer(F.greatest("total_credit", F.lit(0)) * decimal_literal(rate)),
    )


def compute_rewards(
    matched_requests: DataFrame, source: Extracts, rate: Decimal
) -> DataFrame:
    """Return one reward row per matched customer, regardless of how many requests they sent."""
    customer_ids = matched_requests.select("nro_cliente").distinct()
    customers = get_eligible_customers(source).join(
        customer_ids, "nro_cliente", "left_semi"
    )
    loans = prefilter_by_keys(
        source.table("credito_cliente"), matched_requests, "nro_cliente"
    )
    return with_reward(customers, loans, rate)


def process_reward_requests(
    requests: DataFrame,
    source: Extracts,
    target: Store,
    rate: Decimal,
    keys_per_range: int = KEYS_PER_RANGE,
) -> Metrics:
    """Upsert ``rewards`` by customer, and overwrite ``served_requests`` and ``unserved_requests``.

    Only key ranges containing a matched customer are rewritten. The totals cover the whole table.
    """
    matches = match_requests(requests, get_eligible_customers(source))
    with target.release() as release:
        matched_requests, _ = release.split(
            matches, "reason", "served_requests", "unserved_requests"
        )
        with temporary_table(
            compute_rewards(matched_requests, source, rate), source.spark
        ) as updates:
            KeyedTable(release, "rewards", "nro_cliente", keys_per_range).upsert(
                updates
            )
        rewards = release.read("rewards")
        totals = control_totals(
            rewards, total_credit="total_credit", total_reward="reward"
        ).first()
    return release.figures | {"rewards": totals.asDict()}


def award_rewards(
    source: Extracts,
    target: Store,
    *,
    rate: Decimal = REWARD_RATE,
    keys_per_range: int = KEYS_PER_RANGE,
) -> Metrics:
    """Process all reward requests in the extract, leaving other customers' rewards unchanged."""
    return process_reward_requests(
        source.table("solicitud_cliente"), source, target, rate, keys_per_range
    )


def loyalty_rewards(
    spark: SparkSession, data_dir: str, *, rate: Decimal = REWARD_RATE
) -> DataFrame:
    """Return the reward for each customer uniquely matched by a request."""
    return trial_run(award_rewards, spark, data_dir, rate=rate).read("rewards")


def reward_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each reward request matches zero, one or multiple customers by name."""
    source = Extracts(spark, data_dir)
    matches = match_requests(
        source.table("solicitud_cliente"), get_eligible_customers(source)
    )
    return matches.select("id_solicitud", "match_count", "status", "nro_cliente")


def reward_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a customer for each unmatched reward request using fuzzy name matching.

    Case, accents and spacing are ignored, and one typo is allowed. Suggestions do not grant
    rewards; they help a clerk get the request resubmitted.
    """
    source = Extracts(spark, data_dir)
    customers = get_eligible_customers(source)
    matches = match_requests(source.table("solicitud_cliente"), customers)
    unmatched = matches.filter(F.col("status") == NOT_FOUND)
    request_names = materialize(
        unmatched.select(
            "id_solicitud", "nombre", normalize_text("nombre").alias("name")
        )
    )
    customer_names = customers.select(
        "nro_cliente", normalize_text("full_name").alias("name")
    )
    return join_fuzzy_match(
        request_names, customer_names, "id_solicitud", "name", "nro_cliente"
    ).drop("name")
