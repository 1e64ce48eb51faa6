"""Typed reads: declared schema, exact values, failure on a missing or
incompatible column."""

import datetime as dt
import os

import pytest

from claimcast import schemas
from claimcast.sources import SchemaMismatchError, read_plan, read_selected_pattern, read_table


def test_claims_read_keeps_text_and_repeats(spark, data_dir):
    path = os.path.join(data_dir, "odd", "claims.parquet")
    df = read_table(spark, path, "claims")
    assert df.schema == schemas.CLAIMS
    raw = spark.read.parquet(path)
    assert df.count() == raw.count()
    assert df.where("peril <> trim(peril)").count() == raw.where("peril <> trim(peril)").count()


def test_missing_column_fails(spark, scratch):
    spark.createDataFrame([("water",)], "peril string").write.parquet(f"{scratch}/map")
    with pytest.raises(SchemaMismatchError, match="mapped_peril_group"):
        read_table(spark, f"{scratch}/map", "peril_map")


def test_incompatible_type_fails_and_widening_is_allowed(spark, scratch):
    spark.createDataFrame([("x", True, None)], "claim_number string, cat_ind boolean, recoded_loss_date date").write.parquet(
        f"{scratch}/bad"
    )
    with pytest.raises(SchemaMismatchError, match="claim_number"):
        read_table(spark, f"{scratch}/bad", "cat_overrides")
    spark.createDataFrame([(12, True, None)], "claim_number int, cat_ind boolean, recoded_loss_date date").write.parquet(
        f"{scratch}/narrow"
    )
    assert read_table(spark, f"{scratch}/narrow", "cat_overrides").schema == schemas.CAT_OVERRIDES


def test_csv_plan_and_selected_pattern(spark, scratch):
    with open(f"{scratch}/plan.csv", "w") as fh:
        fh.write("pif,report_month\n1200.5,2027-02-15\n1300,2027-03-01\n")
    plan = {r.report_month: r.pif for r in read_plan(spark, f"{scratch}/plan.csv", fmt="csv").collect()}
    assert plan == {dt.date(2027, 2, 1): 1200.5, dt.date(2027, 3, 1): 1300.0}
    with open(f"{scratch}/sel.csv", "w") as fh:
        fh.write("peril_group,lag_month,percent_reported_by_lag_month,cumulative_percent_reported_by_lag_month\n")
        fh.write("Water,0,0.805,0.805\nWater,1,0.145,0.950\n")
    sel = read_selected_pattern(spark, f"{scratch}/sel.csv", fmt="csv")
    assert sel.columns == ["peril_group", "lag_month", "percent_report_by_lag_month_select",
                           "cumulative_percent_reported_by_lag_month"]
    assert [r.percent_report_by_lag_month_select for r in sel.orderBy("lag_month").collect()] == [0.805, 0.145]


def test_partitioned_claims_prune_to_the_valuation_snapshot(spark, data_dir, scratch):
    from claimcast.jobs import settings
    from claimcast.operators import claims as C

    source = read_table(spark, os.path.join(data_dir, "sf0.001", "claims.parquet"), "claims")
    source.write.partitionBy("date_knowledge").parquet(f"{scratch}/claims")
    df = read_table(spark, f"{scratch}/claims", "claims")
    assert df.schema == schemas.CLAIMS
    snap = C.valuation_snapshot(df, settings.BOOK.valuation_date)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_knowledge" in plan and "2026-12-31" in plan
    assert snap.count() == C.valuation_snapshot(source, settings.BOOK.valuation_date).count()
