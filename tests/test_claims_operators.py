"""Claims preparation rules on small hand-built rows (made up for the tests)."""

import datetime as dt

from claimcast.config import ForecastConfig
from claimcast.operators import claims as C
from claimcast.schemas import CAT_OVERRIDES, CLAIMS, PERIL_MAP

V = dt.date(2021, 3, 31)
CFG = ForecastConfig(forecast_date="2021-04-07", padded_sources=("tpa",))


def claim(number, source="core", peril="water", group="Water", cat_code=None, loss=dt.date(2021, 1, 10),
          notice=dt.date(2021, 1, 20), count=1.0, snapshot=V):
    return (snapshot, number, source, None, peril, group, cat_code, loss, notice, count, "made-up description")


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_flag_rules_first_match_wins(spark):
    claims = frame(spark, [
        claim("1", peril="wind"),                 # reviewed false beats the cat peril
        claim("2", peril="water"),                # reviewed true
        claim("3", peril="water", cat_code=""),   # empty event code still counts
        claim("4", peril="Wind"),                 # case matters: not a cat peril
        claim("5", peril=None),
        claim("6", peril=" wind"),
    ], CLAIMS)
    overrides = frame(spark, [(1, False, None), (2, True, None)], CAT_OVERRIDES)
    matched = C.match_cat_overrides(claims.where("date_knowledge is not null"), overrides, [], "leading")
    flags = {r.claim_number: r.cat for r in C.flag_catastrophe(matched).collect()}
    assert flags == {"1": "N", "2": "Y", "3": "Y", "4": "N", "5": "N", "6": "N"}


def test_strip_modes_match_different_overrides(spark):
    claims = frame(spark, [claim("00120", source="tpa"), claim("00120", source="core"), claim("A12", source="tpa")], CLAIMS)
    overrides = frame(spark, [(12, True, None), (120, False, None)], CAT_OVERRIDES)
    both = C.match_cat_overrides(claims, overrides, ["tpa"], "both").collect()
    leading = C.match_cat_overrides(claims, overrides, ["tpa"], "leading").collect()
    by = lambda rows: sorted((r.claim_number, r.tbl_source, r.override_claim_number) for r in rows)
    assert by(both) == [("00120", "core", None), ("00120", "tpa", 12), ("A12", "tpa", None)]
    assert by(leading) == [("00120", "core", None), ("00120", "tpa", 120), ("A12", "tpa", None)]


def test_repeated_override_rows_multiply_claims(spark):
    claims = frame(spark, [claim("7")], CLAIMS)
    overrides = frame(spark, [(7, False, None), (7, False, None)], CAT_OVERRIDES)
    peril_map = frame(spark, [("water", "Water")], PERIL_MAP)
    prepared = C.prepare_claims(claims, overrides, peril_map, CFG)
    assert prepared.count() == 2


def test_native_and_mapped_groups_differ(spark):
    claims = frame(spark, [claim("8", peril="seepage", group="Water")], CLAIMS)
    overrides = frame(spark, [], CAT_OVERRIDES)
    peril_map = frame(spark, [("water", "Water")], PERIL_MAP)
    native = C.prepare_claims(claims, overrides, None, CFG, peril_source="native")
    mapped = C.prepare_claims(claims, overrides, peril_map, CFG, peril_source="mapped")
    assert native.count() == 1 and mapped.count() == 0


def test_development_columns_and_recoded_loss_date(spark):
    claims = frame(spark, [
        claim("9", loss=dt.date(2021, 1, 31), notice=dt.date(2021, 2, 1)),
        claim("10", loss=dt.date(2021, 1, 1), notice=dt.date(2021, 1, 31)),
        claim("11", loss=dt.date(2021, 2, 5), notice=dt.date(2021, 1, 31)),
        claim("12", loss=None, notice=dt.date(2021, 1, 31)),
    ], CLAIMS)
    overrides = frame(spark, [(11, None, dt.date(2020, 12, 15))], CAT_OVERRIDES)
    matched = C.match_cat_overrides(claims, overrides, [], "leading")
    rows = {r.claim_number: r for r in C.add_development_columns(C.recode_loss_date(matched), V).collect()}
    assert (rows["9"].lag_month, rows["9"].accident_month_age) == (1, 2)
    assert rows["10"].lag_month == 0
    assert rows["11"].loss_date == dt.date(2020, 12, 15) and rows["11"].lag_month == 1
    assert rows["11"].accident_month == dt.date(2020, 12, 1)
    assert rows["12"].lag_month is None and rows["12"].accident_month is None


def test_valuation_snapshot_is_exact(spark):
    claims = frame(spark, [claim("1"), claim("2", snapshot=dt.date(2021, 2, 28))], CLAIMS)
    assert [r.claim_number for r in C.valuation_snapshot(claims, V).collect()] == ["1"]


def test_quarantine_reports_every_issue_sorted(spark, scratch):
    claims = frame(spark, [
        claim("1"),
        claim("2", loss=None, notice=None, count=None, peril="WATER"),
        claim("3", loss=dt.date(2021, 2, 1), notice=dt.date(2021, 1, 1)),
        claim("4", notice=dt.date(2021, 5, 1)),
    ], CLAIMS)
    peril_map = frame(spark, [("water", "Water"), ("water", "Water")], PERIL_MAP)
    valid = C.quarantine_invalid_claims(claims, peril_map, f"{scratch}/q")
    quarantined = {r.claim_number: r.issues for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert [r.claim_number for r in valid.collect()] == ["1"]
    assert quarantined == {
        "2": ["null_claim_count", "null_loss_date", "null_notice", "unmapped_peril"],
        "3": ["notice_before_loss"],
        "4": ["notice_after_snapshot"],
    }
