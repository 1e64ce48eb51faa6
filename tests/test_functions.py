import datetime as dt

from pyspark.sql import functions as F

from claimcast.functions import (
    biased_round,
    emergence_horizon,
    month_diff,
    month_start,
    normalize_claim_number,
    prior_month_end,
    ratio,
    round_half_even,
    shift_months,
)


def one(spark, col, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_normalize_claim_number_modes(spark):
    rows = [("001000000120", "tpa_feed"), ("000", "tpa_feed"), ("00120", "core"), ("A12", "tpa_feed"), (" 012", "tpa_feed")]
    schema = "n string, s string"
    both = one(spark, normalize_claim_number("n", "s", ["tpa_feed"], "both"), schema, rows)
    leading = one(spark, normalize_claim_number("n", "s", ["tpa_feed"], "leading"), schema, rows)
    assert both == ["100000012", "", "00120", "A12", " 012"]
    assert leading == ["1000000120", "", "00120", "A12", " 012"]


def test_month_diff_counts_boundaries(spark):
    rows = [(dt.date(2021, 1, 31), dt.date(2021, 2, 1)), (dt.date(2021, 1, 1), dt.date(2021, 1, 31)),
            (dt.date(2021, 3, 5), dt.date(2020, 12, 31)), (None, dt.date(2021, 1, 1))]
    out = one(spark, month_diff("notice", "loss"), "loss date, notice date", rows)
    assert out == [1, 0, -3, None]


def test_month_helpers(spark):
    rows = [(dt.date(2021, 4, 7),)]
    df = spark.createDataFrame(rows, "d date")
    r = df.select(month_start("d"), prior_month_end("d"), shift_months("d", -2), month_start(F.lit("2021-04-07"))).first()
    assert r[0] == dt.date(2021, 4, 1)
    assert r[1] == dt.date(2021, 3, 31)
    assert r[2] == dt.date(2021, 2, 7)
    assert r[3] == dt.date(2021, 4, 1)


def test_rounding_rules(spark):
    rows = [(2.5,), (3.5,), (0.39,), (0.41,), (None,)]
    assert one(spark, round_half_even("x"), "x double", rows) == [2.0, 4.0, 0.0, 0.0, None]
    assert one(spark, biased_round("x"), "x double", rows) == [3.0, 4.0, 0.0, 1.0, None]


def test_ratio_gives_null_on_zero_or_null(spark):
    rows = [(1.0, 0.0), (1.0, None), (3.0, 2.0)]
    assert one(spark, ratio("a", "b"), "a double, b double", rows) == [None, None, 1.5]


def test_emergence_horizon_is_case_sensitive(spark):
    rows = [("Water",), ("water",), ("Wind",), (None,)]
    out = one(spark, emergence_horizon("g", {"Water": 12}, 18), "g string", rows)
    assert out == [12, 18, 18, 18]


def test_expand_grid_gives_every_combination_once(spark):
    from claimcast.operators.grid import expand_axis, expand_grid

    grid = expand_grid(spark, {"peril_group": ["Water", "Wind", "Fire"], "lag_month": F.sequence(F.lit(0), F.lit(3))})
    rows = sorted((r.peril_group, r.lag_month) for r in grid.collect())
    assert rows == sorted((g, k) for g in ("Water", "Wind", "Fire") for k in range(4))
    groups = spark.createDataFrame([("Water",), ("Wind",)], "peril_group string")
    assert expand_axis(groups, "lag_month", [0, 1, 2]).count() == 6
