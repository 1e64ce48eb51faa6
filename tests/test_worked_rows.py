"""Operators, reviews, studies and controls on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from claimcast import schemas
from claimcast.jobs import settings
from claimcast.operators import development as D
from claimcast.operators import exposure as X
from claimcast.operators import frequency as Q
from claimcast.plans import audits, controls, monitoring, reviews, studies
from claimcast.plans import forecast as P
from claimcast.plans.replay import replay_forecasts
from claimcast.sources import ForecastInputs

BOOK = settings.BOOK
SEP, OCT, NOV, DEC = (dt.date(2026, m, 1) for m in (9, 10, 11, 12))
END_OCT, END_NOV, END_DEC = settings.CLAIM_SNAPSHOTS
SUSPENSE = 4099999999999
LAGS = "peril_group string, lag_month int, claim_count double"


def table(spark, schema, *rows):
    """Rows given as dicts leave the other columns NULL."""
    return spark.createDataFrame([dict.fromkeys(schema.names) | r if isinstance(r, dict) else r for r in rows], schema)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def same(*rows):
    return sorted(rows, key=str)


def claim(number, peril="water", count=1.0, loss=DEC, notice=None, known=END_DEC, **more):
    dates = {"date_knowledge": known, "date_of_loss": loss, "date_first_notice_of_loss": notice or loss}
    return {"claim_number": number, "tbl_source": "core", "peril": peril, "claim_count": count, **dates, **more}


def premium(month, exposure, policy=1, state="TX", **more):
    keys = {
        "date_knowledge": END_DEC,
        "accounting_month": month,
        "policy_id": policy,
        "state": state,
        "product": "HO3",
        "carrier": "cr01",
    }
    return keys | {"earned_exposure": exposure if exposure is None else Decimal(exposure)} | more


def moved(month, net, policy=1, posted=None):
    return (month, policy, net, 0, 0, 0, posted or dt.datetime(month.year, month.month, 2))


@pytest.fixture(scope="module")
def lookups(spark):
    return {
        "cat_overrides": table(spark, schemas.CAT_OVERRIDES),
        "peril_map": table(spark, schemas.PERIL_MAP, ("water", "Water"), ("fire", "Fire"), ("wind", "Wind")),
        "expense_loads": table(spark, schemas.EXPENSE_LOADS),
    }


def test_frequency_history_with_a_quiet_month_a_pif_gap_and_a_catastrophe_only_group(spark, lookups):
    claims = [claim("1", count=1.5, loss=OCT), claim("2", loss=OCT, notice=NOV), claim("3", count=3.0), claim("4", loss=SEP)]
    claims += [claim("5", "wind", loss=NOV), claim("6", "mold"), claim("7", "fire", known=END_NOV)]
    ledger = [
        premium(OCT, "2"),
        premium(OCT, "1"),
        premium(NOV, "4"),
        premium(DEC, "6"),
        premium(DEC, "9", carrier="cr09"),
        premium(dt.date(2027, 1, 1), "1"),
    ]
    inputs = ForecastInputs(
        claims=table(spark, schemas.CLAIMS, *claims),
        premiums=table(spark, schemas.PREMIUMS, *ledger),
        policy_movements=table(spark, schemas.POLICY_MOVEMENTS, moved(SEP, 4), moved(OCT, 2), moved(NOV, 2)),
        **lookups,
    )
    assert rows_of(P.frequency_history(inputs, BOOK, P.claims_summary(inputs, BOOK))) == same(
        ("Water", OCT, OCT, 1.5, Decimal("3.000000000"), 6, 0.5, 0.25),
        ("Water", NOV, None, 0.0, Decimal("4.000000000"), 8, 0.0, 0.0),
        ("Water", DEC, DEC, 3.0, Decimal("6.000000000"), None, 0.5, None),
        ("Wind", OCT, None, 0.0, Decimal("3.000000000"), 6, 0.0, 0.0),
        ("Wind", NOV, None, 0.0, Decimal("4.000000000"), 8, 0.0, 0.0),
        ("Wind", DEC, None, 0.0, Decimal("6.000000000"), None, 0.0, None),
    )


def test_spine_keeps_the_month_of_a_null_sum_and_ignores_repeated_and_null_groups(spark):
    spine = Q.join_exposure_spine(
        spark.createDataFrame([(OCT, 1.0), (NOV, None)], "accounting_month date, earned_exposure double"),
        spark.createDataFrame([("Water",), ("Water",), (None,)], "peril_group string"),
        spark.createDataFrame(
            [("Water", OCT, None), ("Fire", NOV, 2.0)], "peril_group string, report_month date, claim_count double"
        ),
        spark.createDataFrame([(NOV, 7), (DEC, 9)], "target_month date, pif long"),
    )
    assert rows_of(spine) == same(("Water", OCT, OCT, 0.0, 1.0, None), ("Water", NOV, None, 0.0, None, 7))


def test_inception_of_a_missing_policy_a_missing_group_and_the_suspense_policy(spark):
    ledger = table(spark, schemas.PREMIUMS, *[premium(DEC, "1", p) for p in (1, 2, 3, SUSPENSE, SUSPENSE)])
    policies = table(
        spark, schemas.POLICIES, (1, 10, DEC, None), (2, 20, DEC, None), (SUSPENSE, 99, SEP, None), (4, 10, SEP, None)
    )
    joined = X.join_policy_inception(ledger, policies, table(spark, schemas.POLICY_GROUPS, (10, OCT), (99, SEP)))
    assert rows_of(joined, "policy_id", "policy_group_id", "date_first_effective") == same(
        (1, 10, OCT), (2, 20, None), (3, None, None), (SUSPENSE, 99, SEP), (SUSPENSE, 99, SEP)
    )


def test_same_month_claims_leave_out_null_and_negative_lags(spark):
    rows = [
        ("Water", 0, 0.5, OCT), ("Water", 0, 1.0, OCT), ("Water", -1, 4.0, OCT), ("Water", None, 8.0, OCT), ("Water", 1, 2.0, NOV)
    ]
    rows += [("Fire", 0, 0.0, OCT), ("Fire", 0, None, NOV)]
    counts = Q.nonlagged_claims_by_month(spark.createDataFrame(rows, f"{LAGS}, report_month date"))
    assert rows_of(counts) == same(("Water", OCT, 1.5), ("Fire", OCT, 0.0), ("Fire", NOV, None))


def test_lag_shares_before_and_after_the_cut(spark):
    rows = [
        ("Water", -1, 1.0),
        ("Water", 12, 3.0),
        ("Water", 13, 2.0),
        ("Water", None, 2.0),
        ("Fire", 13, 5.0),
        ("Fire", 0, None),
        ("Theft", 0, 0.0),
    ]
    counts = spark.createDataFrame(rows, LAGS)
    assert [r.percent_reported_by_lag_month for r in D.lag_share(counts).orderBy("peril_group", "lag_month").collect()] == [
        *(None, 1.0), None, *(0.25, 0.125, 0.375, 0.25)
    ]
    assert rows_of(monitoring.truncation_effect(counts, BOOK), "peril_group", "lag_month", D.SHARE, "share_cut_off") == same(
        (
            "Water", -1, 0.25, 0.5
        ), ("Water", 12, 0.75, 0.5), ("Fire", 13, 1.0, 0.0), ("Fire", 0, None, 0.0), ("Theft", 0, None, None)
    )


def test_chain_ladder_recovers_the_pattern_that_pooling_overstates(spark):
    """Every accident month reports half at once and a quarter in each of the next two; the book doubles monthly."""
    cells = [(2, 0, 3.0), (2, -1, 1.0), (2, 1, 2.0), (2, 2, 2.0), (1, 0, 8.0), (1, 1, 4.0), (0, 0, 16.0)]
    ignored = [(0, 1, 9.0), (5, None, 9.0), (9, 4, 9.0), (None, 0, 9.0)]
    schema, cfg = "peril_group string, accident_month_age int, lag_month int, claim_count double", BOOK.with_(
        horizons={"Water": 3}
    )
    claims = spark.createDataFrame([("Water", *c) for c in cells + ignored], schema)
    pattern = D.reporting_pattern(claims, cfg.with_(pattern_method="chain_ladder")).orderBy("lag_month").collect()
    assert [tuple(r)[1:] for r in pattern] == [(0, 0.5, 0.5), (1, 0.25, 0.75), (2, 0.25, 1.0), (3, 0.0, 1.0)]
    pooled = D.reporting_pattern(spark.createDataFrame([("Water", *c) for c in cells], schema), cfg)
    assert pooled.where("lag_month = 0").first()[D.CUMULATIVE] == 28 / 36


def test_accuracy_by_months_ahead(spark):
    bands = ", ".join(f"{name} double" for name in ("claim_count_projection", *Q.TOTALS))
    forecasts = [(OCT, OCT, 1.0, 2.0, 4.0, 6.0), (OCT, NOV, 2.0, 0.0, 1.0, 2.0), (OCT, DEC, None, None, None, None)]
    forecasts += [
        (NOV, NOV, 6.0, 7.0, 8.0, 9.0), (NOV, DEC, 1.0, None, 2.0, None), (NOV, dt.date(2027, 1, 1), 1.0, 1.0, 1.0, 1.0)
    ]
    forecasts = spark.createDataFrame(
        [("Water", *f) for f in forecasts], f"peril_group string, forecast_month date, report_month date, {bands}"
    )
    claims = [(SEP, OCT, 2.0), (OCT, OCT, 4.0), (SEP, NOV, 1.0), (OCT, NOV, 3.0), (None, NOV, 1.0), (SEP, NOV, None)]
    claims = spark.createDataFrame(
        [("Water", *c) for c in claims], "peril_group string, accident_month date, report_month date, claim_count double"
    )
    # October had 6 claims, November 5 and December none. Errors: -2 and 3 in the month itself, -4 and 2 a month ahead.
    assert rows_of(reviews.forecast_accuracy(forecasts, claims, END_DEC)) == [
        ("Water", 0, 2, 0.5, 2.5, 0.5, 0.5),
        ("Water", 1, 2, -1.0, 3.0, 0.0, 1.0),
        ("Water", 2, 0, None, None, None, None),
    ]


def test_replay_equals_single_runs_and_scans_each_table_once(spark, data_dir, scratch):
    inputs = settings.inputs(spark, os.path.join(data_dir, "odd"), (*settings.MODEL_TABLES, "finance_plan_archive"))
    cfg = BOOK.with_(premium_snapshot=END_DEC, horizons={"Water": 9}, rounding_offset=0.5, keep_zero_claim_months=True)
    replay = replay_forecasts(inputs, cfg, [NOV, DEC, "2019-05-05"])
    then = cfg.with_(forecast_date=NOV)
    single = P.forecast_claim_counts(spark, reviews.as_known_then(inputs, inputs.finance_plan_archive, then), then, scratch)
    for stage, want in single.stages.items():
        got = getattr(replay, stage).where(f"forecast_month = '{NOV}'")
        got = got.orderBy(*schemas.STAGE_ORDER[stage]).select(want.columns).collect()
        want = want.orderBy(*schemas.STAGE_ORDER[stage]).collect()
        assert len(got) == len(want) > 0 and all(
            a == b or a == pytest.approx(b) for x, y in zip(got, want) for a, b in zip(x, y)
        ), stage
    plan = replay.forecast._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line]
    assert [sum(column in scan for scan in scans) for column in ("loss_description", "earned_base", "posted_at")] == [0, 1, 1]


def test_seasonality_counts_quiet_months_and_prefers_ultimates(spark):
    old_oct, old_nov = OCT.replace(year=2025), NOV.replace(year=2025)
    claims = [
        ("Water", old_oct, "N", 4.0),
        ("Water", old_oct, "Y", 9.0),
        ("Water", OCT, "N", 1.0),
        ("Water", NOV, "N", 1.0),
        ("Wind", OCT, "Y", 1.0),
    ]
    frequencies = studies.accident_month_frequency(
        spark.createDataFrame(claims, "peril_group string, accident_month date, cat string, claim_count double"),
        spark.createDataFrame(
            [("Water", OCT, 8.0), ("Water", NOV, None)], "peril_group string, accident_month date, ultimate_claim_count double"
        ),
        spark.createDataFrame(
            [(old_oct, 2.0), (old_nov, 1.0), (OCT, 2.0), (NOV, 1.0), (DEC, 0.0)], "accounting_month date, earned_exposure double"
        ),
    )
    assert rows_of(studies.seasonality(frequencies)) == [
        ("Water", 10, 2, 3.0, 2.0, 4.0, 1.5),
        ("Water", 11, 1, 0.0, 0.0, 0.0, 0.0),
        ("Wind", 10, 2, 0.0, 0.0, 0.0, None),
        ("Wind", 11, 2, 0.0, 0.0, 0.0, None),
    ]


def test_claims_take_their_policys_one_segment(spark, lookups):
    claims = [
        claim("1", policy_id=1), claim("1", policy_id=1), claim("2", policy_id=2, count=0.5), claim("3"), claim("4", policy_id=8)
    ]
    claims += [claim("5", "fire", policy_id=3), claim("6", "wind", policy_id=1)]
    inputs = ForecastInputs(
        claims=table(spark, schemas.CLAIMS, *claims),
        premiums=table(
            spark,
            schemas.PREMIUMS,
            premium(NOV, "1"),
            premium(DEC, "2"),
            premium(NOV, "1", 2),
            premium(DEC, None, 2, "NM"),
            premium(DEC, "2", 3),
        ),
        policies=table(spark, schemas.POLICIES, (1, 10, OCT, None), (2, 10, DEC, None)),
        policy_groups=table(spark, schemas.POLICY_GROUPS, (10, dt.date(2024, 12, 31))),
        **lookups,
    )
    assert rows_of(
        studies.claim_frequency_by_policy_segment(inputs, BOOK),
        "peril_group",
        "state",
        "tenure_years",
        "claim_count",
        "frequency",
    ) == same(
        ("Water", "TX", 2, 2.0, 0.5), ("Water", "NM", 2, 0.0, None), ("Water", "TX", None, 0.0, 0.0), (
            "Water", None, None, 2.5, None
        ),
        ("Fire", "TX", 2, 0.0, 0.0), ("Fire", "NM", 2, 0.0, None), ("Fire", "TX", None, 1.0, 0.5),
    )


def test_severity_and_conflicting_ratios(spark):
    ultimates = [("Water", OCT, 4.0), ("Water", NOV, 0.0), ("Water", DEC, 2.0), ("Fire", OCT, 1.0)]
    ultimates = spark.createDataFrame(ultimates, "peril_group string, accident_month date, ultimate_claim_count double")
    premiums = spark.createDataFrame(
        [(OCT, Decimal(800)), (NOV, Decimal(100))], "accounting_month date, earned_ebsl decimal(28,9)"
    )
    ratios = table(spark, schemas.LOSS_RATIOS, ("Water", OCT, 0.25), ("Water", NOV, 0.5), ("Water", DEC, 0.5), ("fire", OCT, 0.5))
    rows = studies.severity_from_loss_ratios(ultimates, premiums, ratios, "earned_ebsl")
    assert rows_of(rows, "peril_group", "accident_month", "ultimate_loss", "severity") == same(
        ("Water", OCT, 200.0, 50.0), ("Water", NOV, 50.0, None), ("Water", DEC, None, None), ("Fire", OCT, None, None)
    )
    with pytest.raises(ValueError, match="2 loss ratios .*'Water' in 2026-10-01"):
        studies.severity_from_loss_ratios(ultimates, premiums, ratios.union(ratios.where("loss_ratio = 0.25")), "earned_ebsl")


def test_rollforward_names_the_first_cause_that_applies(spark, lookups):
    opening = [
        claim("dropped", count=2.0),
        claim("moved", count=4.0),
        claim("recoded", count=8.0),
        claim("halved"),
        claim("mapped", "mold", 16.0),
        claim("twice"),
    ]
    closing = [
        claim("new", count=32.0),
        claim("moved", "fire", 4.0),
        claim("recoded", count=8.0, cat_code=""),
        claim("halved", count=0.5),
    ]
    closing += [
        claim("mapped", count=16.0),
        claim("twice"),
        claim("twice"),
        claim("storm", "wind"),
        claim("dropped", count=None, tbl_source="other"),
    ]
    claims = table(spark, schemas.CLAIMS, *[c | {"date_knowledge": END_OCT} for c in opening], *closing)
    roll = lambda rows: rows_of(controls.claim_count_rollforward(rows, lookups["cat_overrides"], lookups["peril_map"], BOOK))
    assert roll(claims) == [
        (END_DEC, "Fire", 0.0, 0.0, 0.0, 4.0, 0.0, 0.0, 4.0), (END_DEC, "Water", 16.0, 32.0, -2.0, 12.0, -8.0, 0.5, 50.5)
    ]
    assert roll(claims.where(f"date_knowledge = '{END_DEC}'")) == roll(claims.limit(0)) == []


def test_opposite_errors_of_policy_groups_do_not_cancel(spark):
    terms = [(1, 10, SEP, END_NOV), (2, 20, END_OCT, None), (3, 30, NOV, OCT), (4, 10, DEC, dt.date(2027, 12, 1))]
    ledger = [
        moved(SEP, None),
        moved(OCT, 2),
        moved(NOV, -2),
        moved(NOV, 1, 2),
        moved(NOV, 5, None),
        moved(NOV, -1, 77),
        moved(dt.date(2027, 1, 1), 9),
    ]
    rows = controls.reconcile_policies_in_force(
        table(spark, schemas.POLICY_MOVEMENTS, *ledger), table(spark, schemas.POLICIES, *terms), BOOK.forecast_month
    )
    assert sorted(map(tuple, rows.collect())) == [(SEP, None, 1, 0, None, 1, 0), (OCT, 2, 2, 1, 0, 2, 0), (NOV, 5, 1, 1, 4, 0, 4)]


def test_backtest_counts_only_the_accident_months_that_were_developed(spark):
    claims = [("Water", OCT, NOV, 3.0), ("Water", NOV, NOV, 9.0), ("Water", SEP, DEC, 9.0), ("Fire", OCT, NOV, 9.0)]
    rows = monitoring.runoff_backtest(
        spark.createDataFrame([("Water", OCT)], "peril_group string, accident_month date"),
        table(spark, schemas.RUNOFF, ("Water", NOV, 5.0)),
        spark.createDataFrame(claims, "peril_group string, accident_month date, report_month date, claim_count double"),
        BOOK.with_(forecast_date=NOV),
        END_DEC,
    )
    assert rows_of(rows) == [("Water", NOV, 5.0, 3.0, 2.0), ("Water", DEC, None, 0.0, None)]


def test_audits_of_late_postings_and_strip_modes(spark):
    ledger = [
        moved(OCT, 1, posted=dt.datetime(2026, 10, 31, 23, 59)),
        moved(OCT, 2, posted=dt.datetime(2026, 11, 1)),
        moved(OCT, None, posted=dt.datetime(2026, 12, 5)),
    ]
    assert rows_of(audits.late_movement_postings(table(spark, schemas.POLICY_MOVEMENTS, *ledger))) == [(OCT, 3, 2, 2)]
    claims = table(spark, schemas.CLAIMS, *[claim(n, tbl_source="tpa_feed") for n in ("00120", "0012", "00770")], claim("120"))
    overrides = table(spark, schemas.CAT_OVERRIDES, (12, True, None), (12, False, None))
    assert rows_of(
        audits.strip_mode_override_differences(claims, overrides, ["tpa_feed"])
    ) == [("00120", "tpa_feed", "12", "120", 2, 0)]


def test_book_total_is_null_where_a_group_is(spark):
    rows = [
        {"peril_group": g, "report_month": m, "claim_count_projection_mid": n}
        for g, m, n in [("A", OCT, 1.0), ("B", OCT, 2.5), ("A", NOV, 1.0), ("B", NOV, None)]
    ]
    totals = Q.book_forecast_totals(table(spark, schemas.FORECAST, *rows))
    assert rows_of(totals, "report_month", "peril_groups", "claim_count_projection_mid") == [(OCT, 2, 3.5), (NOV, 2, None)]
