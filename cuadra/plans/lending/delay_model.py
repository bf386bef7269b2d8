"""Late-payment probability model for installments, used to guide collections and deferral offers.

A logistic regression is trained on each loan's features as of one horizon before the cutoff, with
labels from the outcomes between then and the cutoff. It then scores the features as of the cutoff.
To avoid target leakage, payments of the installments being forecast are never an input.
"""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import total, zero_if_null
from cuadra.operators.skew import lookup, lookup_deduplicated
from cuadra.plans import PROCESS_DATE
from cuadra.plans.lending.deferrals import MORTGAGE
from cuadra.plans.lending.schedule import INSTALLMENT_KEY, LOAN_KEY
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts

FORECAST_START = date(2025, 7, 1)
HORIZON = timedelta(days=181)

_COUNT_COLUMNS = ("due_earlier", "late_earlier", "due_so_far", "late_so_far")


def build_loan_histories(source: Extracts, cutoff: date) -> DataFrame:
    """Count each loan's due and late installments as of the cutoff and one horizon earlier.

    The ``owner_`` columns hold the same counts across all of the borrower's loans, and
    ``credit_use`` is the borrower's store credit utilization.
    """
    is_earlier_period = F.col("fecha_venc_cuota") < cutoff - HORIZON
    counts = (
        _with_late_label(
            source.table("cuota_credito").filter(F.col("fecha_venc_cuota") < cutoff)
        )
        .dropDuplicates(INSTALLMENT_KEY)
        .groupBy(LOAN_KEY)
        .agg(
            F.count_if(is_earlier_period).alias("due_earlier"),
            F.count_if(is_earlier_period & F.col("was_late")).alias("late_earlier"),
            F.count("*").alias("due_so_far"),
            F.count_if("was_late").alias("late_so_far"),
        )
    )
    loans = source.table("credito_cliente").select(
        LOAN_KEY, "nro_cliente", "cod_credito"
    )
    loans = materialize(
        loans.join(counts, LOAN_KEY, "left").fillna(0, list(_COUNT_COLUMNS))
    )
    utilization = F.try_divide(F.col("saldo").cast("double"), "credito").alias(
        "credit_use"
    )
    owner_stats = (
        loans.groupBy("nro_cliente")
        .agg(*(F.sum(name).alias(f"owner_{name}") for name in _COUNT_COLUMNS))
        .join(
            source.table("cliente").select("nro_cliente", utilization),
            "nro_cliente",
            "left",
        )
    )
    return lookup(loans, owner_stats, "nro_cliente", "left").withColumns(
        {f"owner_{name}": F.coalesce(f"owner_{name}", name) for name in _COUNT_COLUMNS}
    )


def fit_late_probability(histories: DataFrame) -> Column:
    """Fit the model and return a scoring expression for the :func:`build_loan_histories` output.

    A loan's installments share the same features, so each loan yields up to two weighted training
    rows, one per label. If either class is missing from the training data, every loan gets the
    smoothed overall late rate.
    """
    late_count = F.col("late_so_far") - F.col("late_earlier")
    on_time_count = F.col("due_so_far") - F.col("due_earlier") - late_count
    total_due, total_late, recent_late, recent_on_time = histories.agg(
        total("due_so_far"),
        total("late_so_far"),
        total(late_count),
        total(on_time_count),
    ).first()
    base_rate = (total_late + 1) / (total_due + 2)
    if not (recent_late and recent_on_time):
        return F.lit(base_rate)
    training_df = histories.select(
        array_to_vector(F.array(*_build_features("earlier", base_rate))).alias(
            "features"
        ),
        F.posexplode(F.array(on_time_count, late_count)).alias("label", "installments"),
    ).filter(F.col("installments") > 0)
    model = LogisticRegression(weightCol="installments", regParam=0.001, tol=1e-4).fit(
        training_df
    )
    terms = zip(
        model.coefficients.toArray(), _build_features("so_far", base_rate), strict=True
    )
    # Round for reproducibility: the last digits depend on the order in which partitions are summed.
    log_odds = round(model.intercept, 8) + sum(round(float(w), 8) * x for w, x in terms)
    return 1 / (1 + F.exp(-log_odds))


def installment_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FORECAST_START,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Return the prediction and actual outcome for each installment due in ``[cutoff, as_of)``."""
    source = Extracts(spark, data_dir)
    histories = materialize(build_loan_histories(source, cutoff))
    forecast = histories.select(
        LOAN_KEY, fit_late_probability(histories).alias("late_probability")
    )
    due_date = F.col("fecha_venc_cuota")
    holdout_df = source.table("cuota_credito").filter(
        (due_date >= cutoff) & (due_date < as_of)
    )
    return lookup_deduplicated(
        _with_late_label(holdout_df), forecast, *INSTALLMENT_KEY
    ).select(*INSTALLMENT_KEY, "late_probability", "was_late")


def _with_late_label(installments: DataFrame) -> DataFrame:
    paid_date = F.col("fecha_pago_cuota")
    return installments.withColumn(
        "was_late", paid_date.isNull() | (paid_date > F.col("fecha_venc_cuota"))
    )


def _build_features(period: str, base_rate: float) -> list[Column]:
    def smoothed_log_odds_ratio(prefix: str) -> Column:
        """Return late log-odds relative to the base rate, smoothed with two pseudo-observations."""
        late_count = F.col(f"{prefix}late_{period}")
        due_count = F.col(f"{prefix}due_{period}")
        odds = (late_count + 2 * base_rate) / (
            due_count - late_count + 2 * (1 - base_rate)
        )
        return F.log(odds) - math.log(base_rate / (1 - base_rate))

    clipped_utilization = F.least(
        F.greatest(zero_if_null("credit_use"), F.lit(0)), F.lit(1.5)
    )
    return [
        smoothed_log_odds_ratio(""),
        smoothed_log_odds_ratio("owner_"),
        clipped_utilization,
        F.isnull("credit_use").cast("double"),
        F.col("cod_credito").eqNullSafe(MORTGAGE).cast("double"),
    ]
