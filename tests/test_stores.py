"""Stage store and claims snapshot store round trips."""

import datetime as dt

from pyspark.sql import functions as F

from claimcast import schemas
from claimcast.sources import (
    load_claims_snapshot,
    read_all_stage_rows,
    read_claims_store,
    read_stage,
    write_stage,
)

PATTERN = schemas.PATTERN


def pattern_rows(spark, group, share):
    return spark.createDataFrame([(group, 0, share, share), (group, 1, 1 - share, 1.0)], PATTERN)


def test_stage_write_replaces_only_its_date_and_group(spark, scratch):
    jan, dec = dt.date(2027, 1, 7), dt.date(2026, 12, 7)
    write_stage(pattern_rows(spark, "Water", 0.8), scratch, "pattern", jan)
    write_stage(pattern_rows(spark, "Wind", 0.6), scratch, "pattern", jan)
    write_stage(pattern_rows(spark, "Water", 0.7), scratch, "pattern", dec)
    write_stage(pattern_rows(spark, "Water", 0.9), scratch, "pattern", jan)
    rows = read_all_stage_rows(spark, scratch, "pattern").collect()
    got = {(r.forecast_date, r.peril_group, r.lag_month): r.percent_report_by_lag_month_select for r in rows}
    assert len(rows) == 6
    assert got[(jan, "Water", 0)] == 0.9 and got[(jan, "Wind", 0)] == 0.6 and got[(dec, "Water", 0)] == 0.7


def test_stage_read_is_typed_and_selects_one_date(spark, scratch):
    write_stage(pattern_rows(spark, "Water", 1 / 3), scratch, "pattern", dt.date(2027, 1, 7))
    back = read_stage(spark, scratch, "pattern", "2027-01-07")
    assert back.schema == PATTERN
    assert back.where(F.col("lag_month") == 0).first().percent_report_by_lag_month_select == 1 / 3
    assert read_stage(spark, scratch, "pattern", "2026-01-07").count() == 0
    assert read_stage(spark, f"{scratch}/never", "runoff", "2027-01-07").count() == 0


def test_snapshot_store_reload_is_idempotent(spark, scratch):
    def c(day, n):
        return (day, n, "core", None, "water", "Water", None, day, day, 1.0, "made-up text ")

    nov, dec = dt.date(2026, 11, 30), dt.date(2026, 12, 31)
    claims = spark.createDataFrame([c(nov, "1"), c(nov, "1"), c(dec, "2"), c(dt.date(2026, 10, 31), "3")], schemas.CLAIMS)
    store = f"{scratch}/claims"
    for day in (nov, dec, nov):
        load_claims_snapshot(claims, store, day)
    back = read_claims_store(spark, store)
    assert back.schema == schemas.CLAIMS
    assert sorted((r.date_knowledge, r.claim_number) for r in back.collect()) == [(nov, "1"), (nov, "1"), (dec, "2")]


def test_covered_group_without_rows_loses_its_old_ones(spark, scratch):
    jan = dt.date(2027, 1, 7)
    write_stage(pattern_rows(spark, "Water", 0.8).union(pattern_rows(spark, "", 0.5)), scratch, "pattern", jan)
    assert {r.peril_group for r in read_stage(spark, scratch, "pattern", jan).collect()} == {"Water", ""}
    write_stage(pattern_rows(spark, "Wind", 0.6), scratch, "pattern", jan, covered=("Water",))
    assert {r.peril_group for r in read_stage(spark, scratch, "pattern", jan).collect()} == {"Wind", ""}


def test_reload_of_a_snapshot_that_is_empty_now(spark, scratch):
    day = dt.date(2026, 11, 30)
    claims = spark.createDataFrame([(day, "1", "core", None, "water", "Water", None, day, day, 1.0, "made-up text")], schemas.CLAIMS)
    load_claims_snapshot(claims, f"{scratch}/claims", day)
    load_claims_snapshot(claims.limit(0), f"{scratch}/claims", day)
    assert read_claims_store(spark, f"{scratch}/claims").count() == 0
