"""Tests for the physical plans executed by jobs and streams, read from Spark's event log."""

import inspect
import json
import re
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from cuadra.discovery import discover_queries

# These queries execute eagerly, so the returned DataFrame's plan does not show their work.
JOB_QUERY_NAMES = {
    name
    for name, query in discover_queries().items()
    if re.search(r"trial_run|Store|materialize|running_total", inspect.getsource(query))
} | {"supervisor_chains", "supervisor_payroll_rollup", "linked_customer_groups"}


def flatten_plan(plan: dict) -> list[str]:
    return [
        plan["simpleString"],
        *(node for child in plan["children"] for node in flatten_plan(child)),
    ]


@pytest.fixture(scope="module")
def steps(data_root, tmp_path_factory) -> dict[str, list[str]]:
    """Return the nodes of all executed plans, keyed by query or, for streams, by micro-batch."""
    log_dir = tmp_path_factory.mktemp("events")
    command = [
        sys.executable,
        "-m",
        "tests.logged_runs",
        data_root / "sf0.01",
        log_dir,
        *JOB_QUERY_NAMES,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    nodes_by_query = defaultdict(list)
    with next(log_dir.glob("local-*")).open(encoding="utf-8") as log:
        for line in log:
            if "SparkListenerSQLExecutionStart" in line[:100]:
                event = json.loads(line)
                nodes_by_query[event["description"]] += flatten_plan(
                    event["sparkPlanInfo"]
                )
    return nodes_by_query


def test_plans_have_no_python_udfs_stateful_operators_or_cross_joins(steps):
    assert JOB_QUERY_NAMES <= set(steps)
    assert any("batch = 0" in description for description in steps)
    unscalable_pattern = (
        r"\w*(Cartesian|NestedLoop|Python|InArrow|InPandas|StateStore|StreamingDedup)"
    )
    assert not [
        node
        for nodes in steps.values()
        for node in nodes
        if re.match(unscalable_pattern, node)
    ]


@pytest.mark.parametrize(
    ("name", "key", "shuffles"),
    [
        # One shuffle each for transactions and cardholders.
        ("card_points_monthly", "nro_tarjeta", 2),
        ("advance_levy_detail", "nro_tarjeta", 2),
        # As above, plus one for the keys used in the independent count.
        ("transaction_verdicts", "nro_tarjeta", 3),
        # Visits only; patients are already partitioned by national ID.
        ("late_payment_fines", "pac_run", 1),
        # One each to cluster visits and exam requests, with no earlier shuffle to deduplicate.
        ("clinic_lookup_store", ".*(diagnostico|resultados)", 2),
        # One shuffle of installments, shared by the exported files and the returned lines.
        ("schedule_lines", "nro_solic_credito", 1),
        ("payroll_statement", "", 0),
        ("employee_logins", "", 0),
    ],
)
def test_job_shuffles_each_large_table_once(steps, name, key, shuffles):
    exchanges = [
        node for node in steps[name] if re.match(rf"Exchange \w+ing\({key}", node)
    ]
    assert len(exchanges) == shuffles, exchanges
