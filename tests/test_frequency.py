"""Frequency history, statistics, bands and premium measures on small rows
(made up for the tests), and the saved values of a past run."""

import datetime as dt
import decimal

import pytest

from claimcast.operators import exposure as X
from claimcast.operators import frequency as Q
from claimcast.schemas import EXPENSE_LOADS, POLICY_MOVEMENTS, PREMIUMS

# Same-month claims and PIF of the saved run, 2019-01 to 2021-03.
SAVED_CLAIMS = [81, 108.5, 102.5, 78, 143, 159, 187, 187, 192, 190, 205, 207, 258, 266, 300, 285, 333, 349, 394,
                364, 322, 341, 289, 343, 355, 280, 381]
SAVED_PIF = [32082, 37320, 45295, 54782, 65123, 74548, 84310, 93431, 101711, 110864, 119798, 128270, 136149,
             143894, 152969, 160752, 166021, 171511, 176915, 181742, 186329, 190731, 194850, 199275, 203339,
             207646, 214286]
# Planned PIF back-solved from the saved mid band, with saved run-off and totals (low, mid, high).
SAVED_PLAN = [
    (dt.date(2021, 4, 1), 218606.294340, 85.0, (432.300919, 505.488646, 578.676372)),
    (dt.date(2021, 5, 1), 226556.461575, 21.0, (380.931389, 456.780772, 532.630154)),
    (dt.date(2021, 6, 1), 235535.639618, 12.0, (386.196655, 465.052198, 543.907741)),
]


def month(i):
    y, m = divmod(2019 * 12 + i, 12)
    return dt.date(y, m + 1, 1)


def history(spark, rows):
    schema = "peril_group string, accounting_month date, report_month date, reported_claims double, pif bigint, earned_exposure decimal(28,9)"
    return Q.add_frequency_ratios(spark.createDataFrame(rows, schema))


def test_saved_statistics_and_bands(spark):
    rows = [("Water", month(i), month(i), float(c), p, decimal.Decimal(1)) for i, (c, p) in enumerate(zip(SAVED_CLAIMS, SAVED_PIF))]
    stats = Q.frequency_stats(history(spark, rows), dt.date(2019, 1, 1))
    s = stats.first()
    assert s.avg_reported_freq_pif == pytest.approx(0.00192349743099774, rel=1e-12)
    assert s.std_reported_freq_pif == pytest.approx(0.000334791741303479, rel=1e-12)
    plan = spark.createDataFrame([(m, p) for m, p, _, _ in SAVED_PLAN], "report_month date, pif double")
    runoff = spark.createDataFrame([("Water", m, r) for m, _, r, _ in SAVED_PLAN], "peril_group string, report_month date, claim_count_projection double")
    out = {r.report_month: r for r in Q.combine_forecast(Q.nonlagged_projection(stats, plan), runoff).collect()}
    for m, _, _, (low, mid, high) in SAVED_PLAN:
        r = out[m]
        assert r.claim_count_projection_low == pytest.approx(low, rel=1e-6)
        assert r.claim_count_projection_mid == pytest.approx(mid, rel=1e-6)
        assert r.claim_count_projection_high == pytest.approx(high, rel=1e-6)


def test_zero_claim_months_are_skipped_unless_kept(spark):
    rows = [("Water", month(0), month(0), 2.0, 100, decimal.Decimal(1)), ("Water", month(1), None, 0.0, 100, decimal.Decimal(1)),
            ("Water", month(2), month(2), 4.0, 100, decimal.Decimal(1))]
    h = history(spark, rows)
    skipped = Q.frequency_stats(h, dt.date(2019, 1, 1)).first()
    kept = Q.frequency_stats(h, dt.date(2019, 1, 1), keep_zero_claim_months=True).first()
    assert skipped.avg_reported_freq_pif == pytest.approx(0.03)
    assert kept.avg_reported_freq_pif == pytest.approx(0.02)


def test_zero_pif_gives_null_frequency_and_one_month_gives_null_spread(spark):
    rows = [("Water", month(0), month(0), 2.0, 0, decimal.Decimal(0)), ("Water", month(1), month(1), 3.0, 100, decimal.Decimal(2))]
    h = history(spark, rows)
    freq = {r.accounting_month: r.reported_freq_pif for r in h.collect()}
    assert freq[month(0)] is None
    s = Q.frequency_stats(h, dt.date(2019, 1, 1)).first()
    assert s.avg_reported_freq_pif == pytest.approx(0.03) and s.std_reported_freq_pif is None
    plan = spark.createDataFrame([(month(30), 1000.0)], "report_month date, pif double")
    band = Q.nonlagged_projection(Q.frequency_stats(h, dt.date(2019, 1, 1)), plan).first()
    assert band.claim_count_projection_nonlagged_mid == pytest.approx(30.0)
    assert band.claim_count_projection_nonlagged_low is None and band.claim_count_projection_nonlagged_high is None


def test_plan_month_without_runoff_has_null_totals_unless_filled(spark):
    nl = spark.createDataFrame([("Water", month(30), 10.0, 8.0, 12.0)],
                               "peril_group string, report_month date, claim_count_projection_nonlagged_mid double, "
                               "claim_count_projection_nonlagged_low double, claim_count_projection_nonlagged_high double")
    runoff = spark.createDataFrame([("Water", month(29), 5.0)], "peril_group string, report_month date, claim_count_projection double")
    plain = Q.combine_forecast(nl, runoff).first()
    filled = Q.combine_forecast(nl, runoff, fill_missing_runoff=True).first()
    assert plain.claim_count_projection is None and plain.claim_count_projection_mid is None
    assert filled.claim_count_projection == 0.0 and filled.claim_count_projection_mid == 10.0


def premium(month_, carrier="A", base="1", exposure="0.5", state="S0", product="P0", snapshot=dt.date(2021, 3, 31)):
    d = decimal.Decimal
    amounts = {"base": base, "total_optionals": "3", "optionals_equipment_breakdown": "1", "optionals_service_line": "1",
               "policy_fee": "2", "exposure": exposure}
    values = []
    for name in ("base", "total_optionals", "optionals_equipment_breakdown", "optionals_service_line", "policy_fee", "exposure"):
        v = amounts[name]
        values += [d(v) * 12 if v is not None else None, d(v) if v is not None else None]
    return (snapshot, month_, 1, state, product, carrier, *values)


def test_ledger_filter_and_null_terms(spark):
    rows = [premium(month(0)), premium(month(0), carrier=None), premium(month(0), carrier="x"), premium(None),
            premium(month(0), base=None)]
    premiums = spark.createDataFrame(rows, PREMIUMS)
    loads = spark.createDataFrame([("S0", "P0", "A", decimal.Decimal(5))], EXPENSE_LOADS)
    ledger = X.filter_premium_ledger(premiums, dt.date(2021, 3, 31), ["x"])
    assert ledger.count() == 2
    m = X.monthly_premium_measures(X.join_expense_loads(ledger, loads)).first()
    assert m.earned_exposure == decimal.Decimal("1.0")
    assert m.earned_prem_x_ebsl_x_policy_fees == decimal.Decimal("2")
    assert m.written_expense_load == decimal.Decimal("10")
    assert m.earned_expense_load == decimal.Decimal("5")


def test_duplicate_expense_loads_double_rows(spark):
    premiums = spark.createDataFrame([premium(month(0))], PREMIUMS)
    loads = spark.createDataFrame([("S0", "P0", "A", decimal.Decimal(5)), ("S0", "P0", "A", decimal.Decimal(6))], EXPENSE_LOADS)
    ledger = X.filter_premium_ledger(premiums, dt.date(2021, 3, 31))
    assert X.join_expense_loads(ledger, loads).count() == 2


def test_pif_is_running_total_without_gap_filling(spark):
    ts = dt.datetime(2021, 1, 5)
    rows = [(month(0), None, 10, 0, 1, 0, ts), (month(2), None, 5, 1, 0, 1, ts), (month(2), None, None, 1, 0, 0, ts),
            (month(3), None, None, 0, 0, 0, ts)]
    movements = spark.createDataFrame(rows, POLICY_MOVEMENTS)
    net = X.net_policy_movement(movements, through=month(2))
    pif = {r.target_month: r.pif for r in X.policies_in_force(net).collect()}
    assert pif == {month(0): 9, month(2): 14}
