"""Tests for ML models: holdout accuracy, data leakage and behaviour with insufficient data."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from cuadra.plans.cards.segments import cardholder_segments
from cuadra.plans.customers.properties import rent_estimate_model
from cuadra.plans.lending.delay_model import FORECAST_START, installment_delay_model
from tests.building import ask, make_numbered_rows, collect_sorted_rows, collect_column
from tests.comparison import assert_equals_sql, connect_duckdb
from tests.samples import CARD_TABLES, make_transaction

PAYMENT_OUTCOMES_SQL = """
    SELECT DISTINCT nro_solic_credito, nro_cuota,
           coalesce(fecha_pago_cuota > fecha_venc_cuota, true) AS was_late
    FROM cuota_credito SEMI JOIN credito_cliente USING (nro_solic_credito)
    WHERE fecha_venc_cuota
"""
SPENDING_FEATURES_SQL = """
    SELECT numrun, count(*) AS transactions, avg(monto_transaccion::DOUBLE) AS mean_amount,
           count(*) FILTER (nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo')) / count(*)
               AS cash_share
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta WHERE monto_transaccion > 0)
    JOIN tarjeta_cliente USING (nro_tarjeta)
    SEMI JOIN cliente USING (numrun)
    LEFT JOIN catalogo ON campo = 'cod_tptran_tarjeta' AND codigo = cod_tptran_tarjeta
    GROUP BY numrun
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delay_model_outperforms_base_rate_on_holdout(spark, data_root, scale):
    data_dir = str(data_root / scale)
    forecast = installment_delay_model(spark, data_dir).toArrow()
    holdout_sql = f"{PAYMENT_OUTCOMES_SQL} BETWEEN '2025-07-01' AND '2025-12-14'"
    assert_equals_sql(forecast.drop_columns("late_probability"), holdout_sql, data_dir)
    with connect_duckdb(data_dir) as connection:
        base_rate = np.mean(
            [
                r[2]
                for r in connection.sql(
                    f"{PAYMENT_OUTCOMES_SQL} < '2025-07-01'"
                ).fetchall()
            ]
        )

    scored_pdf = forecast.to_pandas()
    is_late = scored_pdf.was_late
    probability = scored_pdf.late_probability
    area_under_roc = (probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert probability.between(0, 1).all()
    assert area_under_roc >= 0.70
    assert ((probability - is_late) ** 2).mean() < ((base_rate - is_late) ** 2).mean()


def test_future_payments_do_not_leak_into_forecast(extracts, data_root):
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in ("cuota_credito", "credito_cliente", "cliente")
    }
    forecast_columns = ("nro_solic_credito", "nro_cuota", "late_probability")
    baseline = collect_sorted_rows(
        ask(installment_delay_model, extracts(**tables)), *forecast_columns
    )
    for row in tables["cuota_credito"]:
        if (row["fecha_venc_cuota"] or date.min) >= FORECAST_START:
            row.update(
                fecha_pago_cuota=None,
                monto_pagado=1,
                saldo_por_pagar=9,
                cod_forma_pago=4,
            )
    assert (
        collect_sorted_rows(
            ask(installment_delay_model, extracts(**tables)), *forecast_columns
        )
        == baseline
    )


def test_delay_model_scores_loan_without_history(extracts):
    installment = {
        "nro_solic_credito": 1,
        "nro_cuota": 1,
        "fecha_venc_cuota": "2025-07-01",
    }
    source = extracts(
        credito_cliente=[{"nro_solic_credito": 1}],
        cuota_credito=[installment, installment],
    )
    assert collect_sorted_rows(ask(installment_delay_model, source)) == [
        (1, 1, 0.5, True)
    ]


def test_rent_model_fits_power_law_and_requires_two_distinct_areas(extracts):
    listings = [
        (1, 4, 200),
        (1, 16, 400),
        (1, 25, None),
        (2, 10, 100),
        (2, 10, 300),
        (3, 10, 0),
    ]
    fields = ("id_tipo_propiedad", "superficie", "valor_arriendo")
    properties = [
        None,
        *(dict(zip(fields, values, strict=True)) for values in listings),
    ]
    estimates_df = ask(
        rent_estimate_model, extracts(cliente=[{"propiedades": properties}])
    )
    assert collect_sorted_rows(
        estimates_df, "list_position", "training_rows", "estimated_rent"
    ) == [
        (2, 2, pytest.approx(200)),
        (3, 2, pytest.approx(400)),
        (4, 2, pytest.approx(500)),
        (5, 2, None),
        (6, 2, None),
        (7, 0, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, scale):
    data_dir = str(data_root / scale)
    segmented = cardholder_segments(spark, data_dir).toArrow()
    assert_equals_sql(
        segmented.drop_columns("segment"), SPENDING_FEATURES_SQL, data_dir
    )

    holders_pdf = segmented.to_pandas()
    features = np.c_[
        np.log(holders_pdf.transactions),
        np.log(holders_pdf.mean_amount),
        holders_pdf.cash_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[holders_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), holders_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (features**2).sum()


@pytest.mark.parametrize(("amounts", "segments"), [((7, 7, 7), 1), ((7, 7, 900), 2)])
def test_cardholders_with_identical_features_share_a_segment(
    extracts, amounts, segments
):
    holders = [{"numrun": national_id} for national_id in (1, 2, 3)]
    source = extracts(
        catalogo=CARD_TABLES["catalogo"],
        cliente=make_numbered_rows("nro_cliente", *holders),
        tarjeta_cliente=make_numbered_rows("nro_tarjeta", *holders),
        transaccion_tarjeta=[
            make_transaction(1, x, card=card) for card, x in enumerate(amounts, 1)
        ],
    )
    labels = collect_column(ask(cardholder_segments, source), "segment", by="numrun")
    assert labels[0] == labels[1] and len(set(labels)) == segments
