"""Column rules checked against plain Python on generated values, many values
per Spark evaluation."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimcast.functions import biased_round, month_diff, normalize_claim_number, round_half_even, shift_months

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
DATES = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=60))
def test_month_diff_matches_calendar_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(month_diff("b", "a")).collect()]
    assert got == [(b.year - a.year) * 12 + b.month - a.month for a, b in pairs]


@SETTINGS
@given(st.lists(st.tuples(DATES, st.integers(-30, 30)), min_size=1, max_size=60))
def test_shift_months_keeps_first_of_month(spark, rows):
    firsts = [(d.replace(day=1), k) for d, k in rows]
    df = spark.createDataFrame(firsts, "d date, k int")
    got = [r[0] for r in df.select(shift_months("d", "k")).collect()]
    expected = []
    for d, k in firsts:
        y, m = divmod(d.year * 12 + d.month - 1 + k, 12)
        expected.append(dt.date(y, m + 1, 1))
    assert got == expected


CLAIM_TEXT = st.text(alphabet="0123A -", min_size=0, max_size=12)


@SETTINGS
@given(st.lists(st.tuples(CLAIM_TEXT, st.sampled_from(["tpa", "core", "TPA"])), min_size=1, max_size=60))
def test_zero_stripping_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "n string, s string")
    out = df.select(
        normalize_claim_number("n", "s", ["tpa"], "both"), normalize_claim_number("n", "s", ["tpa"], "leading")
    ).collect()
    for (n, s), (both, leading) in zip(rows, out):
        assert both == (n.strip("0") if s == "tpa" else n)
        assert leading == (n.lstrip("0") if s == "tpa" else n)


@SETTINGS
@given(st.lists(st.integers(-4000, 4000), min_size=1, max_size=60))
def test_roundings_on_exact_quarters(spark, quarters):
    values = [q / 4 for q in quarters]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(round_half_even("x"), biased_round("x")).collect()
    for v, (even, biased) in zip(values, out):
        assert even == float(round(v))
        assert biased == float(math.floor(v + 0.6))


GROUPS = st.sampled_from(["Water", "Wind", "water"])
LAGS = st.one_of(st.none(), st.integers(-3, 22))
COUNTS = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.0]))


@SETTINGS
@given(st.lists(st.tuples(GROUPS, LAGS, COUNTS), min_size=1, max_size=80))
def test_reporting_pattern_matches_brute_force(spark, rows):
    from claimcast.config import ForecastConfig
    from claimcast.operators.development import reporting_pattern

    cfg = ForecastConfig(forecast_date="2027-01-07")
    df = spark.createDataFrame(rows, "peril_group string, lag_month int, claim_count double")
    got = {(r.peril_group, r.lag_month): (r[2], r[3]) for r in reporting_pattern(df, cfg).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        h = 12 if g == "Water" else 18
        lags = sorted({k for gg, k, _ in rows if gg == g and k is not None and k <= h})
        n = {}
        for k in lags:
            vals = [c for gg, kk, c in rows if gg == g and kk == k and c is not None]
            n[k] = sum(vals) if vals else None
        total = sum(v for v in n.values() if v is not None) if any(v is not None for v in n.values()) else None
        running = None
        for k in lags:
            if n[k] is not None:
                running = n[k] if running is None else running + n[k]
            share = n[k] / total if (n[k] is not None and total) else None
            cum = running / total if (running is not None and total) else None
            expected[(g, k)] = (share, cum)
    assert got.keys() == expected.keys()
    for key, (share, cum) in expected.items():
        gs, gc = got[key]
        assert (gs is None) == (share is None) and (gc is None) == (cum is None)
        if share is not None:
            assert math.isclose(gs, share, rel_tol=1e-12)
        if cum is not None:
            assert math.isclose(gc, cum, rel_tol=1e-12)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(-1, 14), st.one_of(st.none(), st.integers(0, 400))), min_size=1, max_size=15, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.integers(-2, 12), st.integers(0, 100)), min_size=1, max_size=14, unique_by=lambda t: t[0]),
)
def test_runoff_matches_brute_force(spark, ultimates, pattern):
    from claimcast.config import ForecastConfig
    from claimcast.operators.development import runoff_projection

    cfg = ForecastConfig(forecast_date="2027-01-07")
    m = 2027 * 12  # month index of the forecast month, 2027-01

    def month(index):
        y, mo = divmod(index, 12)
        return dt.date(y, mo + 1, 1)

    total_weight = sum(w for _, w in pattern) or 1
    shares = [(k, w / total_weight) for k, w in pattern]
    u_rows = [("Water", month(m - 1 - age), age, None if u is None else float(u)) for age, u in ultimates]
    p_rows = [("Water", k, s, s) for k, s in shares]
    u_df = spark.createDataFrame(u_rows, "peril_group string, accident_month date, accident_month_age int, ultimate_claim_count double")
    p_df = spark.createDataFrame(p_rows, "peril_group string, lag_month int, percent_report_by_lag_month_select double, cumulative_percent_reported_by_lag_month double")
    got = {r.report_month: r.claim_count_projection for r in runoff_projection(u_df, p_df, cfg).collect()}
    expected = {}
    for age, u in ultimates:
        for k, s in shares:
            report = m - 1 - age + k
            if report < m:
                continue
            cell = None if u is None else float(math.floor(u * s + 0.6))
            prior = expected.get(month(report), "absent")
            if prior == "absent":
                expected[month(report)] = cell
            elif cell is not None:
                expected[month(report)] = cell if prior is None else prior + cell
    expected = {k: (0.0 if v is None else v) for k, v in expected.items()}
    assert got == expected
