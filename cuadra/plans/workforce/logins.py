"""Build the login table, with a user name and an initial password for every employee.

Both are derived from personnel data. User names may collide, and the password is guessable: it
must be changed on first use and should not be treated as a secret.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode
from cuadra.functions.dates import years_between
from cuadra.functions.money import round_to_integer
from cuadra.functions.text import (
    empty_to_null,
    full_name,
    concat_with_separator,
    substring_or_null,
)
from cuadra.operators.skew import lookup
from cuadra.operators.totals import Metrics, reconcile_row_counts
from cuadra.plans import PROCESS_DATE
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import Catalog
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Store

MAX_NAME_LENGTH = 60
MAX_LOGIN_LENGTH = 20
# User names get an X suffix when tenure is below this threshold.
TENURE_THRESHOLD_YEARS = 10
# Surname (start, length) slices used in the initial password, keyed by uppercase marital status.
SURNAME_SLICES = {
    "CASADO": [(1, 2)],
    "ACUERDO DE UNION CIVIL": [(1, 2)],
    "SOLTERO": [(1, 1), (-1, 1)],
    "DIVORCIADO": [(1, 1), (-1, 1)],
    "VIUDO": [(-3, 2)],
    "SEPARADO": [(-2, 2)],
}
DEFAULT_SURNAME_LETTERS = "xx"


def derive_logins(staff: DataFrame, catalog: Catalog, as_of: date) -> DataFrame:
    """Derive a login for each employee with a known marital status, skipping null components."""
    name = full_name("pnombre", "snombre", "appaterno")
    return catalog.named(staff, marital_status="id_estado_civil").select(
        "id_emp",
        "numrun_emp",
        "dvrun_emp",
        F.substring(name, 1, MAX_NAME_LENGTH).alias("employee_name"),
        F.substring(_user_name(as_of), 1, MAX_LOGIN_LENGTH).alias("user_name"),
        F.substring(_initial_password(as_of), 1, MAX_LOGIN_LENGTH).alias(
            "initial_code"
        ),
    )


def rebuild_logins(source: Extracts, target: Store, *, as_of: date) -> Metrics:
    """Overwrite ``logins`` only if the source is non-empty and every employee has a login."""
    staff = source.table("empleado")
    with target.release() as release:
        logins = release.replace("logins", derive_logins(staff, source.catalog, as_of))
        counts = reconcile_row_counts(staff, logins).first().asDict()
        if not counts["is_complete"]:
            raise PublishRefused(release, "Not every employee has a login", **counts)
    return counts


def employee_logins(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return all derivable user names, even if a missing login blocks publishing."""
    logins = trial_run(rebuild_logins, spark, data_dir, as_of=as_of).read("logins")
    return logins.drop("initial_code")


def employee_initial_codes(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each employee's initial password."""
    source = Extracts(spark, data_dir)
    logins = derive_logins(source.table("empleado"), source.catalog, as_of)
    return logins.select("id_emp", "initial_code")


def login_collisions(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return employees with duplicate user names, and the earliest hire, who keeps the name.

    Null hire dates sort last, and ties are broken by the lowest employee ID.
    """
    source = Extracts(spark, data_dir)
    staff = source.catalog.named(
        source.table("empleado"), marital_status="id_estado_civil"
    )
    logins = staff.withColumn(
        "user_name", F.substring(_user_name(as_of), 1, MAX_LOGIN_LENGTH)
    )
    earliest_hire = F.min(
        F.struct(F.isnull("fecha_contrato"), "fecha_contrato", "id_emp")
    )
    collisions = (
        logins.groupBy("user_name")
        .agg(F.count("*").alias("employees"), earliest_hire["id_emp"].alias("kept_by"))
        .filter(F.col("employees") > 1)
    )
    return lookup(logins, collisions, "user_name").select("id_emp", *collisions.columns)


def _user_name(as_of: date) -> Column:
    tenure = round_to_integer(years_between("fecha_contrato", as_of))
    return concat_with_separator(
        F.lower(F.substring("marital_status", 1, 1)),
        F.lower(F.substring("pnombre", 1, 3)),
        F.length(empty_to_null("pnombre")),
        F.lit("*"),
        substring_or_null(round_to_integer("sueldo_base"), -1, 1),
        "dvrun_emp",
        tenure,
        F.when(tenure < TENURE_THRESHOLD_YEARS, "X"),
    )


def _initial_password(as_of: date) -> Column:
    letters_by_status = {
        status: concat_with_separator(
            *(substring_or_null("appaterno", *span) for span in slices)
        )
        for status, slices in SURNAME_SLICES.items()
    }
    return concat_with_separator(
        substring_or_null("numrun_emp", 3, 1),
        F.year("fecha_nac") + 2,
        substring_or_null(round_to_integer("sueldo_base") - 1, -3, 3),
        F.lower(
            decode(
                F.upper("marital_status"), letters_by_status, DEFAULT_SURNAME_LETTERS
            )
        ),
        "id_emp",
        F.lit(f"{as_of:%m%Y}"),
    )
