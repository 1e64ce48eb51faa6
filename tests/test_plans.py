"""Plan shape: no Python in the hot path, filters and column pruning reach the
scans, and the result does not depend on input partitioning."""

import os

import pytest

from claimcast.jobs import reports, settings, studies
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.plans import forecast as P
from claimcast.sources.tables import load_inputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepared_claims_push_filters_and_prune_columns(spark, data_dir):
    t = load_inputs(spark, os.path.join(data_dir, "sf0.001"), settings.CLAIM_TABLES)
    df = D.reporting_pattern(C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, settings.BOOK), settings.BOOK)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(date_knowledge), EqualTo(date_knowledge,2026-12-31)" in text
    assert "loss_description" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_premium_measures_stay_in_the_jvm(spark, data_dir):
    t = load_inputs(spark, os.path.join(data_dir, "sf0.001"), settings.MODEL_TABLES)
    df = P.frequency_history(t, settings.BOOK, P.claims_summary(t, settings.BOOK))
    text = plan_text(df)
    assert "EvalPython" not in text
    assert "written_base" not in text


@pytest.mark.parametrize(
    "job, column, scans",
    [
        (reports.pattern_drift_between_snapshots, "loss_description", 1),
        (reports.ultimates_by_snapshot, "loss_description", 0),
        (studies.claim_count_rollforward, "loss_description", 2),
        (studies.reconcile_policies_in_force, "posted_at", 1),
    ],
)
def test_large_tables_are_scanned_once(spark, data_dir, job, column, scans):
    """No scan is left where a job has written its sums already; the roll-forward reads claims and their archive."""
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and column in line for line in plan.splitlines()) == scans
    assert "Cross" not in plan and "Python" not in plan


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = load_inputs(spark, root, settings.CLAIM_TABLES)
    base = D.claims_by_lag(C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, settings.BOOK))
    shuffled = D.claims_by_lag(
        C.prepare_claims(t.claims.repartition(7), t.cat_overrides.repartition(3), t.peril_map, settings.BOOK)
    )
    key = lambda rows: sorted(rows, key=lambda r: (r.peril_group or "", r.lag_month if r.lag_month is not None else -999))
    assert key(base.collect()) == key(shuffled.collect())


def test_source_report_counts_every_claim_row_once(spark):
    import datetime as dt

    from claimcast import schemas
    from claimcast.jobs.settings import BOOK
    from claimcast.plans.audits import claims_by_source_system

    day = dt.date(2026, 12, 31)
    claim = lambda n, peril: (day, n, "core", None, peril, None, None, day, day, 1.0, "made-up text")
    claims = spark.createDataFrame([claim("1", "WATER"), claim("2", "water"), claim("3", "wind")], schemas.CLAIMS)
    overrides = spark.createDataFrame(
        [(1, True, None), (1, True, None), (2, None, None)], "claim_number long, cat_ind boolean, recoded_loss_date date"
    )
    row = claims_by_source_system(claims, overrides, BOOK).first()
    assert (row.claim_rows, row.claim_count, row.override_rows, row.cat_rows, row.cat_claim_count) == (3, 3.0, 1, 2, 2.0)
