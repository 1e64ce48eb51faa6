"""Reviews of earlier forecasts, against rows worked out by hand and on the small tables."""

import datetime as dt
import os

import pytest

from claimcast.jobs import reviews
from claimcast.plans.audits import claim_snapshot_restatements
from claimcast.plans.reviews import forecast_vs_actual

JULY, AUGUST, SEPTEMBER = (dt.date(2026, m, 1) for m in (7, 8, 9))


def test_forecast_beside_reported_claims(spark):
    band = "claim_count_projection_low double, claim_count_projection_mid double, claim_count_projection_high double"
    forecast = [("Water", JULY, 1.0, 3.0, 5.0), ("Water", AUGUST, None, None, None), ("Water", SEPTEMBER, 1.0, 2.0, 3.0)]
    forecast += [("Fire", JULY, 1.0, 2.0, 3.0)]
    claims = [("Water", JULY, 2.0), ("Water", JULY, 3.0), ("Water", JULY, None), ("Water", AUGUST, 4.0), ("Wind", JULY, 9.0)]
    rows = forecast_vs_actual(
        spark.createDataFrame(forecast, f"peril_group string, report_month date, {band}"),
        spark.createDataFrame(claims, "peril_group string, report_month date, claim_count double"),
        dt.date(2026, 8, 31),
    )
    got = {(r.peril_group, r.report_month): (r.actual_claim_count, r.error, r.within_band) for r in rows.collect()}
    assert got == {("Water", JULY): (5.0, -2.0, True), ("Water", AUGUST): (4.0, None, None), ("Fire", JULY): (0.0, 2.0, False)}


def test_restated_claims_name_their_changed_columns(spark):
    a, b = dt.date(2026, 11, 30), dt.date(2026, 12, 31)
    rows = [(a, "s", "1", "x", 1), (b, "s", "1", "x", 1), (b, "s", "1", "x", 1)]  # repeated only
    rows += [(a, "s", "2", "x", 1), (b, "s", "2", None, 1)]  # a value became NULL
    rows += [(a, "s", "3", "x", 1), (a, "s", "3", "y", 2), (b, "s", "3", "x", 2), (b, "s", "3", "y", 1)]  # same sets
    rows += [(a, "s", "4", "x", 1), (b, "t", "4", "y", 2)]  # two claims, one snapshot each
    rows += [(a, "s", "5", "x", 1), (b, "s", "5", "X", 2)]
    claims = spark.createDataFrame(rows, "date_knowledge date, tbl_source string, claim_number string, peril string, n int")
    got = {r.claim_number: r.changed for r in claim_snapshot_restatements(claims, a, b, ["peril", "n"]).collect()}
    assert got == {"2": ["peril"], "5": ["n", "peril"]}


@pytest.mark.parametrize("scale", ("sf0.001", "odd"))
def test_parts_of_the_change_add_up(spark, data_dir, scale):
    rows = reviews.forecast_change_since_last_run(spark, os.path.join(data_dir, scale)).collect()
    assert rows
    for r in rows:
        parts = (r.change_from_plan, r.change_from_frequency, r.change_from_runoff)
        if None not in parts:
            assert r.change == pytest.approx(sum(parts), abs=3e-6)


def test_review_covers_the_months_since(spark, data_dir):
    rows = reviews.forecast_vs_actual_by_month(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r.report_month.month for r in rows} == set(range(7, 13)) and any(r.within_band is not None for r in rows)
    assert len({(r.peril_group, r.report_month) for r in rows}) == len(rows)
