"""Cluster cardholders by transaction frequency, mean amount and share of cash advances."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.plans.cards.transactions import CASH_TYPES, deduplicate_and_join_holders
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts


def build_spending_features(source: Extracts) -> DataFrame:
    """Compute each cardholder's count, mean amount and cash share over positive transactions."""
    spending_df = source.table("transaccion_tarjeta").filter(
        F.col("monto_transaccion") > 0
    )
    with_holder_df = deduplicate_and_join_holders(spending_df, source)
    with_type_df = source.catalog.named_if_known(
        with_holder_df, transaction_type="cod_tptran_tarjeta"
    )
    transaction_count = F.count("*")
    is_cash = F.col("transaction_type").isin(*CASH_TYPES)
    return with_type_df.groupBy("numrun").agg(
        transaction_count.alias("transactions"),
        (F.sum("monto_transaccion") / transaction_count)
        .cast("double")
        .alias("mean_amount"),
        (F.count_if(is_cash) / transaction_count).alias("cash_share"),
    )


def with_segments(features_df: DataFrame, segments: int) -> DataFrame:
    """Add a k-means ``segment`` based on standardised log frequency, log amount and cash share."""
    features_df = materialize(features_df)
    features = [F.log("transactions"), F.log("mean_amount"), F.col("cash_share")]
    scaled_features = _standardise_features(features_df, features)
    if not scaled_features:
        return features_df.withColumn("segment", F.lit(0).cast("long"))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=1, maxIter=40, tol=0.01).fit(vectors_df)
    segment = F.col("prediction").cast("long").alias("segment")
    return model.transform(vectors_df).select(*features_df.columns, segment)


def cardholder_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Return each active cardholder's spending features and assigned segment."""
    return with_segments(build_spending_features(Extracts(spark, data_dir)), segments)


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance and stddev
    ]
