"""Late payment fines for visits: a daily rate by specialty, less an age-based discount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import band_by_lower_bound, decode
from cuadra.functions.dates import completed_years, in_year
from cuadra.functions.money import percent_of, round_to_integer
from cuadra.functions.text import full_name, title_case
from cuadra.operators.skew import lookup_deduplicated
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.customers.identity import deduplicate_by_national_id
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

# Pesos per day overdue, keyed by exact specialty name.
DAILY_RATES = {
    "Medicina General": 1100,
    "Cirugía General": 1200,
    "Dermatología": 1200,
    "Ortopedia y Traumatología": 1300,
    "Inmunología": 1700,
    "Otorrinolaringología": 1700,
    "Fisiatría": 1900,
    "Medicina Interna": 1900,
    "Psiquiatría Adultos": 2000,
    "Cirugía Digestiva": 2300,
    "Reumatología": 2300,
}
DEFAULT_DAILY_RATE = 1000
# Discount percentage, keyed by minimum age on the payment date.
AGE_DISCOUNTS = {65: 15, 75: 20, 85: 25}


def filter_late_payments(visits_df: DataFrame, year: int) -> DataFrame:
    """Filter to visits paid in the given year and after their due date."""
    return visits_df.filter(
        in_year("fecha_pago", year) & F.expr("fecha_pago > fecha_venc_pago")
    )


def compute_fines_for_year(source: Extracts, year: int) -> DataFrame:
    """Compute the fine for each late payment in the year with a known patient and specialty."""
    late_payments_df = filter_late_payments(source.table("atencion"), year)
    customers_df = source.table("cliente").withColumn(
        "patient_name", full_name(*FULL_NAME_COLUMNS)
    )
    patients_df = deduplicate_by_national_id(
        customers_df, "dvrun", "patient_name", "fecha_nacimiento"
    )
    visits_df = lookup_deduplicated(
        late_payments_df,
        patients_df.withColumnRenamed("numrun", "pac_run"),
        "pac_run",
        "ate_id",
    )
    days_late = F.datediff("fecha_pago", "fecha_venc_pago").cast("long")
    base_fine = days_late * decode("specialty", DAILY_RATES, DEFAULT_DAILY_RATE)
    discount = band_by_lower_bound(
        completed_years("fecha_nacimiento", "fecha_pago"), AGE_DISCOUNTS, 0
    )
    return source.catalog.named(visits_df, specialty="esp_id").select(
        "ate_id",
        "pac_run",
        "dvrun",
        title_case("patient_name").alias("patient_name"),
        "fecha_venc_pago",
        "fecha_pago",
        days_late.alias("days_late"),
        "specialty",
        round_to_integer(percent_of(base_fine, 100 - discount)).alias("fine"),
    )


def rebuild_fines(source: Extracts, target: Store, *, year: int) -> Metrics:
    """Overwrite the ``fines`` table with the given year's fines."""
    with target.release() as release:
        release.replace(
            "fines", compute_fines_for_year(source, year), total_fines="fine"
        )
    return release.figures


def late_payment_fines(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year - 1
) -> DataFrame:
    """Return the fine for each visit paid late in ``year``, which defaults to the previous year."""
    return trial_run(rebuild_fines, spark, data_dir, year=year).read("fines")
