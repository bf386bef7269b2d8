"""Per-customer metrics, queried with SQL from the output tables of several jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.points import rebuild_points
from cuadra.plans.clinic.fines import rebuild_fines
from cuadra.plans.lending.rewards import award_rewards
from cuadra.sources.extracts import Extracts
from cuadra.sources.questions import ask_sql
from cuadra.sources.store import Store

CUSTOMER_METRICS_SQL = """
WITH fined AS (
    SELECT pac_run AS numrun, count(*) AS late_payments, sum(fine) AS total_fines
    FROM stored_fines GROUP BY pac_run
), earning AS (
    SELECT numrun, count(*) AS transactions, sum(points) AS total_points
    FROM stored_points_detail GROUP BY numrun
)
SELECT c.nro_cliente, r.reward,
       nvl(late_payments, 0) AS late_payments, nvl(total_fines, 0) AS total_fines,
       nvl(transactions, 0) AS transactions, nvl(total_points, 0) AS total_points
FROM cliente c
LEFT JOIN fined USING (numrun)
LEFT JOIN earning USING (numrun)
LEFT JOIN stored_rewards r ON r.nro_cliente = c.nro_cliente
WHERE coalesce(r.nro_cliente, late_payments, transactions) IS NOT NULL
"""


def stored_customer_figures(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Run the jobs and return each customer's reward, last year's fines and this year's points."""
    source = Extracts(spark, data_dir)
    target = Store.scratch(spark)
    award_rewards(source, target)
    rebuild_fines(source, target, year=as_of.year - 1)
    rebuild_points(source, target, year=as_of.year)
    return ask_sql(CUSTOMER_METRICS_SQL, source, target)
