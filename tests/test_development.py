"""Pattern, ultimates and run-off, including the saved values of a past run."""

import datetime as dt

import pytest

from claimcast.config import ForecastConfig
from claimcast.operators import development as D

CFG = ForecastConfig(forecast_date="2021-04-07")

# Claims per lag of the saved Water run (shares scaled so the smallest is 1).
SAVED_LAG_COUNTS = [41681 / 6, 1209, 187, 74, 45, 37.5, 19, 21, 5, 10, 1, 7, 9]
# Reported claims per accident month, newest first (age 0 to 12), and the saved ultimates.
SAVED_REPORTED = [381, 333, 429, 404, 370, 414, 396, 446, 486, 429, 414, 367, 368]
SAVED_ULTIMATES = [470, 350, 441, 411, 375, 418, 398, 448, 488, 430, 415, 367, 368]
# Saved run-off from 2021-04 to 2022-03.
SAVED_RUNOFF = [85, 21, 12, 9, 6, 4, 3, 1, 2, 1, 0, 1]


def month(offset):
    y, m = divmod(2021 * 12 + 3 - 1 + offset, 12)
    return dt.date(y, m + 1, 1)


def saved_inputs(spark):
    counts = spark.createDataFrame(
        [("Water", k, float(n)) for k, n in enumerate(SAVED_LAG_COUNTS)], "peril_group string, lag_month int, claim_count double"
    )
    reported = spark.createDataFrame(
        [("Water", month(-age), age, float(n)) for age, n in enumerate(SAVED_REPORTED)],
        "peril_group string, accident_month date, accident_month_age int, claim_count double",
    )
    return D.reporting_pattern(counts, CFG), reported


def test_saved_run_ultimates_and_runoff_match_exactly(spark):
    pattern, reported = saved_inputs(spark)
    ultimates = D.ultimate_claim_counts(reported, pattern, CFG)
    got = {r.accident_month_age: r.ultimate_claim_count for r in ultimates.collect()}
    assert [got[a] for a in range(13)] == [float(u) for u in SAVED_ULTIMATES]
    runoff = {r.report_month: r.claim_count_projection for r in D.runoff_projection(ultimates, pattern, CFG).collect()}
    assert [runoff[month(i + 1)] for i in range(12)] == [float(x) for x in SAVED_RUNOFF]
    assert sum(runoff.values()) == 145


def test_saved_pattern_shares(spark):
    pattern, _ = saved_inputs(spark)
    rows = sorted(pattern.collect(), key=lambda r: r.lag_month)
    assert rows[0].percent_report_by_lag_month_select == pytest.approx(0.8104728941432683, rel=1e-12)
    assert rows[-1].cumulative_percent_reported_by_lag_month == 1.0
    cum = [r.cumulative_percent_reported_by_lag_month for r in rows]
    assert cum == sorted(cum)


def test_pattern_keeps_negative_lags_and_drops_tail_and_null(spark):
    rows = [("Water", -1, 1.0, 1), ("Water", 0, 3.0, 1), ("Water", 13, 4.0, 1), ("Water", None, 9.0, 1)]
    claims = spark.createDataFrame(rows, "peril_group string, lag_month int, claim_count double, x int")
    shares = {r.lag_month: r.percent_report_by_lag_month_select for r in D.reporting_pattern(claims, CFG).collect()}
    assert shares == {-1: 0.25, 0: 0.75}


def test_ultimate_rounds_half_to_even_and_missing_lag_gives_null(spark):
    pattern = spark.createDataFrame(
        [("Water", 0, 0.5, 0.5), ("Water", 1, 0.25, 0.75), ("Water", 3, 0.25, 1.0)],
        "peril_group string, lag_month int, percent_report_by_lag_month_select double, cumulative_percent_reported_by_lag_month double",
    )
    reported = spark.createDataFrame(
        [("Water", month(0), 0, 1.25), ("Water", month(-1), 1, 2.625), ("Water", month(-2), 2, 5.0)],
        "peril_group string, accident_month date, accident_month_age int, claim_count double",
    )
    got = {r.accident_month_age: r.ultimate_claim_count for r in D.ultimate_claim_counts(reported, pattern, CFG).collect()}
    assert got == {0: 2.0, 1: 4.0, 2: None}
    runoff = D.runoff_projection(D.ultimate_claim_counts(reported, pattern, CFG), pattern, CFG)
    cells = D.runoff_cells(D.ultimate_claim_counts(reported, pattern, CFG), pattern, CFG)
    assert cells.where("ultimate_claim_count is null").where("cell is not null").count() == 0
    assert all(r.claim_count_projection >= 0 for r in runoff.collect())


def test_triangle_cumulates_over_lags(spark):
    rows = [
        ("Water", month(-1), 0, 2.0), ("Water", month(-1), 1, 1.0), ("Water", month(-1), 1, 1.0), ("Water", month(-1), None, 5.0)
    ]
    claims = spark.createDataFrame(rows, "peril_group string, accident_month date, lag_month int, claim_count double")
    got = {r.lag_month: (r.claim_count, r.cumulative_claim_count) for r in D.reported_claims_triangle(claims).collect()}
    assert got == {0: (2.0, 2.0), 1: (2.0, 4.0), None: (5.0, None)}
