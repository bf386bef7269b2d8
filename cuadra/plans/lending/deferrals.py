"""Deferral requests, which add installments to the end of a loan at a rate set by the loan type.

A borrower who took several loans in the previous year also has the last original installment
forgiven. All requests are validated as one batch before the schedule is updated.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode, first_match
from cuadra.functions.dates import in_year, add_months_keep_month_end
from cuadra.functions.money import MONEY
from cuadra.operators.changes import update_by_key
from cuadra.operators.skew import lookup, prefilter_by_keys
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.lending.schedule import (
    INSTALLMENT_KEY,
    LOAN_KEY,
    get_distinct_installments,
)
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts
from cuadra.sources.literal import literal_table
from cuadra.sources.store import Store

DEFERRAL_REQUEST = "POSTERGACION"
MORTGAGE, CONSUMER, CAR = 1, 2, 3

# Interest on added installments by (loan type, installments deferred). Other pairs are rejected.
DEFERRAL_RATES = {
    (MORTGAGE, 1): Decimal("0.000"),
    (MORTGAGE, 2): Decimal("0.005"),
    (CONSUMER, 1): Decimal("0.010"),
    (CAR, 1): Decimal("0.020"),
}
# Error codes for rejected requests.
WRONG_OWNER_CODE = -20001
INVALID_COUNT_CODES = {MORTGAGE: -20002, CONSUMER: -20003, CAR: -20004}
INVALID_TYPE_CODE = -20005
# Payment method recorded on a forgiven installment.
FORGIVEN_PAYMENT_METHOD = 2


def validate_deferral_requests(
    requests: DataFrame, loans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Return each deferral request with its first rejection ``reason``, or null if granted.

    Granted requests also include their ``rate`` and the loan's current ``last_number``,
    ``last_value`` and ``last_due``. The latest due date may not belong to the last installment.
    """
    deferral_requests = requests.filter(F.col("tipo") == DEFERRAL_REQUEST).select(
        "id_solicitud", LOAN_KEY, "nro_cliente", "cuotas_postergar"
    )
    loan_terms = loans.select(
        LOAN_KEY,
        "cod_credito",
        F.col("nro_cliente").alias("owner"),
        F.lit(True).alias("loan_exists"),
    )
    checked = materialize(  # Read three times below.
        lookup(deferral_requests, loan_terms, LOAN_KEY, "left")
        .withColumn("rate", _deferral_rate())
        .withColumn("reason", _terms_rejection_reason())
    )
    request_counts = (
        checked.filter(F.isnull("reason"))
        .groupBy(LOAN_KEY)
        .agg(F.count("*").alias("rivals"))
    )
    affected_installments = prefilter_by_keys(
        installments, checked.filter(F.isnull("reason")), LOAN_KEY
    )
    last_installments = affected_installments.groupBy(LOAN_KEY).agg(
        F.max("nro_cuota").alias("last_number"),
        F.max_by("valor_cuota", "nro_cuota").alias("last_value"),
        F.max("fecha_venc_cuota").alias("last_due"),
    )
    loan_rejection_reason = first_match(
        [
            (F.isnull("last_number"), "NO_INSTALLMENTS"),
            (F.col("rivals") > 1, "REPEATED_REQUEST"),
        ]
    )
    error_codes = {
        "WRONG_OWNER": WRONG_OWNER_CODE,
        "BAD_COUNT": decode("cod_credito", INVALID_COUNT_CODES),
        "BAD_TYPE": INVALID_TYPE_CODE,
    }
    return lookup(
        checked, last_installments.join(request_counts, LOAN_KEY), LOAN_KEY, "left"
    ).select(
        *deferral_requests.columns,
        F.coalesce("reason", loan_rejection_reason).alias("reason"),
        decode("reason", error_codes).cast("long").alias("error_code"),
        "rate",
        "last_number",
        "last_value",
        "last_due",
    )


def generate_deferred_installments(granted: DataFrame) -> DataFrame:
    """Generate the new monthly installments for granted requests. Interest is not compounded."""
    amount = (F.col("last_value") * (1 + F.col("rate"))).cast(MONEY)
    month_offset = F.explode(
        F.sequence(F.lit(1), F.col("cuotas_postergar").cast("int"))
    )
    return granted.withColumn("months", month_offset).select(
        LOAN_KEY,
        (F.col("last_number") + F.col("months")).alias("nro_cuota"),
        add_months_keep_month_end("last_due", F.col("months")).alias(
            "fecha_venc_cuota"
        ),
        amount.alias("valor_cuota"),
        amount.alias("saldo_por_pagar"),
    )


def find_multi_loan_borrowers(loans: DataFrame, year: int) -> DataFrame:
    """Return customers who requested more than one loan in the year, with their ``loans`` count."""
    return (
        loans.filter(
            in_year("fecha_solic_cred", year) & F.col("nro_cliente").isNotNull()
        )
        .groupBy("nro_cliente")
        .agg(F.count("*").alias("loans"))
        .filter(F.col("loans") > 1)
    )


def build_deferred_schedule(
    installments: DataFrame, granted: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Apply granted requests to the schedule, setting ``action`` to KEPT, FORGIVEN or ADDED."""
    multi_loan_borrowers = find_multi_loan_borrowers(loans, as_of.year - 1)
    forgiven_keys = lookup(
        granted, multi_loan_borrowers, "nro_cliente", "left_semi"
    ).select(LOAN_KEY, F.col("last_number").alias("nro_cuota"))
    forgiveness_updates = {
        "fecha_pago_cuota": F.col("fecha_venc_cuota"),
        "monto_pagado": F.col("valor_cuota"),
        "saldo_por_pagar": F.lit(0),
        "cod_forma_pago": F.lit(FORGIVEN_PAYMENT_METHOD),
        "action": F.lit("FORGIVEN"),
    }
    existing = installments.withColumn("action", F.lit("KEPT"))
    added = generate_deferred_installments(granted).withColumn("action", F.lit("ADDED"))
    return update_by_key(
        existing, forgiven_keys, INSTALLMENT_KEY, forgiveness_updates
    ).unionByName(added, allowMissingColumns=True)


def apply_deferrals(source: Extracts, target: Store, *, as_of: date) -> Metrics:
    """Publish ``schedule``, ``granted_requests`` and ``rejected_requests`` in a single release.

    The schedule is always rebuilt from the extract, so reruns are idempotent. Once the extract
    reflects a granted request, that request moves to ``booked_requests`` and is never applied
    again. Until then it is revalidated on each run, and a second request for the same loan causes
    both to be rejected. A grant revoked on revalidation is appended to ``withdrawn_requests``.
    """
    loans = source.table("credito_cliente")
    installments = source.table("cuota_credito")
    requests = source.table("solicitud_cliente")
    with target.release() as release:
        prior_grants = (
            release.read("granted_requests")
            if "granted_requests" in release.tables
            else None
        )
        if prior_grants is not None:
            booked = release.append(
                "booked_requests", _filter_applied_requests(prior_grants, installments)
            )
            requests = requests.join(
                release.read("booked_requests"), "id_solicitud", "left_anti"
            )
        validated = validate_deferral_requests(requests, loans, installments)
        granted, _ = release.split(
            validated, "reason", "granted_requests", "rejected_requests"
        )
        if prior_grants is not None:
            granted_or_booked_ids = granted.select("id_solicitud").union(
                booked.select("id_solicitud")
            )
            withdrawn = prior_grants.join(
                granted_or_booked_ids, "id_solicitud", "left_anti"
            )
            release.append(
                "withdrawn_requests", withdrawn.select("id_solicitud", LOAN_KEY)
            )
        schedule = build_deferred_schedule(
            get_distinct_installments(source), granted, loans, as_of
        )
        release.replace("schedule", schedule)
    return release.figures


def defer_installments(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return the loan schedule with all valid deferrals applied and an ``action`` on each row."""
    return trial_run(apply_deferrals, spark, data_dir, as_of=as_of).read("schedule")


def deferral_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected deferral requests, each with its first rejection reason."""
    rejected = _get_validated_requests(Extracts(spark, data_dir)).filter(
        F.col("reason").isNotNull()
    )
    return rejected.select("id_solicitud", LOAN_KEY, "reason", "error_code")


def deferral_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the installments that the pending deferral requests would add."""
    return generate_deferred_installments(
        _get_validated_requests(Extracts(spark, data_dir)).filter(F.isnull("reason"))
    )


def deferral_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's allowed deferral counts and their rates, based on the loan type."""
    options = literal_table(
        spark,
        "cod_credito bigint, cuotas_postergar bigint, rate decimal(4,3)",
        [
            (loan_type, count, rate)
            for (loan_type, count), rate in DEFERRAL_RATES.items()
        ],
    )
    loans = Extracts(spark, data_dir).table("credito_cliente")
    return loans.join(F.broadcast(options), "cod_credito").select(
        LOAN_KEY, *options.columns
    )


def repeat_borrowers(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return customers eligible for a forgiven installment based on the previous year's loans."""
    loans = Extracts(spark, data_dir).table("credito_cliente")
    return find_multi_loan_borrowers(loans, as_of.year - 1)


def _get_validated_requests(source: Extracts) -> DataFrame:
    tables = map(
        source.table, ("solicitud_cliente", "credito_cliente", "cuota_credito")
    )
    return validate_deferral_requests(*tables)


def _deferral_rate() -> Column:
    return first_match(
        (
            (F.col("cod_credito") == loan_type) & (F.col("cuotas_postergar") == count),
            rate,
        )
        for (loan_type, count), rate in DEFERRAL_RATES.items()
    )


def _terms_rejection_reason() -> Column:
    return first_match(
        [
            (F.isnull("loan_exists"), "CREDIT_NOT_FOUND"),
            (F.col("nro_cliente") != F.col("owner"), "WRONG_OWNER"),
            (
                F.isnull("rate") & F.col("cod_credito").isin(*INVALID_COUNT_CODES),
                "BAD_COUNT",
            ),
            (F.isnull("rate"), "BAD_TYPE"),
        ]
    )


def _filter_applied_requests(granted: DataFrame, installments: DataFrame) -> DataFrame:
    """Return granted requests whose first added installment already exists in the schedule."""
    first_added = granted.withColumn("nro_cuota", F.col("last_number") + 1)
    existing_keys = (
        prefilter_by_keys(installments, granted, LOAN_KEY)
        .select(*INSTALLMENT_KEY)
        .distinct()
    )
    return first_added.join(existing_keys, INSTALLMENT_KEY).select(
        "id_solicitud", LOAN_KEY
    )
