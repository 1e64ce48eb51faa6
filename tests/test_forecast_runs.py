"""Whole forecast runs against the stage store: stopping after a stage,
resuming, single-group runs and reruns that touch only their own date and
groups."""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimcast.jobs import settings
from claimcast.plans import forecast as P
from claimcast.sources import read_all_stage_rows, read_selected_pattern, table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_resume_computes_only_missing_stages(spark, data_dir, scratch):
    t = settings.inputs(spark, os.path.join(data_dir, "sf0.001"))
    cfg = settings.BOOK
    partial = P.forecast_claim_counts(spark, t, cfg, scratch, through="ultimates")
    assert set(partial.stages) == {"pattern", "ultimates"}
    resumed = P.forecast_claim_counts(spark, t, cfg, scratch, resume=True)
    full = P.forecast_claim_counts(spark, t, cfg, f"{scratch}/fresh")
    assert rows(resumed.forecast) == rows(full.forecast)
    water = P.forecast_claim_counts(spark, t, cfg.with_(perils=("Water",)), scratch, resume=True)
    assert not any(water.computed.values())


def test_reruns_touch_only_their_date_and_groups(spark, data_dir, scratch):
    t = settings.inputs(spark, os.path.join(data_dir, "sf0.001"))
    jan = settings.BOOK
    dec = settings.BOOK.with_(forecast_date=dt.date(2026, 12, 7))
    P.forecast_claim_counts(spark, t, jan, scratch)
    P.forecast_claim_counts(spark, t, dec, scratch, through="pattern")
    before = read_all_stage_rows(spark, scratch, "pattern")
    wind_before = rows(before.where("peril_group = 'Wind'"))
    dec_before = rows(before.where(F.col("forecast_date") == dt.date(2026, 12, 7)))
    water = P.forecast_claim_counts(spark, t, jan.with_(perils=("Water",)), scratch)
    assert {r.peril_group for r in water.forecast.collect()} == {"Water"}
    after = read_all_stage_rows(spark, scratch, "pattern")
    assert rows(after.where("peril_group = 'Wind'")) == wind_before
    assert rows(after.where(F.col("forecast_date") == dt.date(2026, 12, 7))) == dec_before


def test_single_group_runs_add_up_to_the_all_group_run(spark, data_dir, scratch):
    t = settings.inputs(spark, os.path.join(data_dir, "sf0.001"))
    full = rows(P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/all").forecast)
    groups = sorted({r[0] for r in full})
    parts = []
    for g in groups:
        run = P.forecast_claim_counts(spark, t, settings.BOOK.with_(perils=(g,)), f"{scratch}/one")
        parts += rows(run.forecast)
    assert sorted(parts, key=str) == full


def test_selected_pattern_replaces_the_fit(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    t = settings.inputs(spark, root)
    selected = read_selected_pattern(spark, table_path(root, "selected_pattern")).where("peril_group <> 'Fire'")
    run = P.forecast_claim_counts(spark, t, settings.BOOK, scratch, pattern=selected)
    assert "pattern" not in run.computed
    fire = run.forecast.where("peril_group = 'Fire'").collect()
    assert fire and all(r.claim_count_projection is None and r.claim_count_projection_mid is None for r in fire)
    ultimates = run.stages["ultimates"].where("peril_group = 'Fire'").collect()
    assert all(r.ultimate_claim_count is None for r in ultimates)


def _by_population(spark, inputs, cfg):
    from claimcast.operators import claims as C

    summary = P.forecast_claims_summary(inputs, cfg)
    model = P.population(summary, P.MODEL_POPULATION)
    pattern = P.population(summary, P.PATTERN_POPULATION)
    separate_model = P.claims_summary(inputs, cfg)
    separate_pattern = (
        C.classified_claims(inputs.claims, inputs.cat_overrides, inputs.peril_map, cfg, strip="both", peril_source="native")
        .groupBy(*P.SUMMARY_KEYS)
        .agg(F.sum("claim_count").alias("claim_count"))
    )
    return rows(model), rows(separate_model), rows(pattern), rows(separate_pattern)


def test_one_scan_summary_equals_separate_populations(spark, data_dir):
    t = settings.inputs(spark, os.path.join(data_dir, "odd"))
    model, separate_model, pattern, separate_pattern = _by_population(spark, t, settings.BOOK)
    assert model == separate_model and pattern == separate_pattern


def test_repeated_peril_map_row_multiplies_only_mapped_claims(spark, data_dir):
    from claimcast.sources import ForecastInputs

    t = settings.inputs(spark, os.path.join(data_dir, "sf0.001"))
    # A repeated map row, made up for the test.
    doubled = t.peril_map.unionByName(t.peril_map.where("peril = 'water'"))
    inputs = ForecastInputs(claims=t.claims, cat_overrides=t.cat_overrides, peril_map=doubled)
    model, separate_model, pattern, separate_pattern = _by_population(spark, inputs, settings.BOOK)
    assert model == separate_model and pattern == separate_pattern


def test_command_line_run_writes_the_stages(spark, data_dir, scratch):
    from claimcast.cli import main
    from claimcast.sources import read_stage

    root = os.path.join(data_dir, "sf0.001")
    args = ["--tables", root, "--stages", scratch, "--forecast-date", "2027-01-07", "--peril", "Water",
            "--padded-source", "tpa_feed", "--excluded-carrier", "cr09"]
    assert main(args) == 0
    written = read_stage(spark, scratch, "forecast", "2027-01-07").collect()
    assert written and {r.peril_group for r in written} == {"Water"}
    job = P.forecast_claim_counts(spark, settings.inputs(spark, root), settings.BOOK.with_(perils=("Water",)), f"{scratch}/job")
    assert rows(read_stage(spark, scratch, "forecast", "2027-01-07")) == rows(job.stages["forecast"])


def test_used_store_gives_what_a_fresh_one_gives(spark, data_dir, scratch):
    t = settings.inputs(spark, os.path.join(data_dir, "sf0.001"))
    no_water = P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/a", through="pattern").stages["pattern"]
    no_water = spark.createDataFrame(no_water.where("peril_group != 'Water'").collect(), no_water.schema)
    P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/a")
    done = P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/a", resume=True)
    assert not any(done.computed.values())
    fresh = rows(P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/b", pattern=no_water).forecast)
    assert rows(P.forecast_claim_counts(spark, t, settings.BOOK, f"{scratch}/a", pattern=no_water, resume=True).forecast) == fresh
    water = [r for r in fresh if "Water" in r]
    assert water and all(r[-1] is None for r in water)


def test_late_reports_of_future_accidents(spark):
    import datetime as dt

    months = [dt.date(2021, 4, 1), dt.date(2021, 5, 1)]
    forecast = spark.createDataFrame(
        [("Water", months[0], 420.49), ("Water", months[1], 400.0), ("Fire", months[0], 5.0)],
        "peril_group string, report_month date, claim_count_projection_nonlagged_mid double",
    )
    pattern = spark.createDataFrame(
        [("Water", 0, 0.8105), ("Water", 1, 0.1411)], "peril_group string, lag_month int, percent_report_by_lag_month_select double"
    )
    got = {(r[0], r[1]): r[2] for r in P.late_future_accident_reports(forecast, pattern).collect()}
    assert got[("Water", months[0])] == 0 and got[("Fire", months[0])] is None
    assert abs(got[("Water", months[1])] - 73.2) < 0.05
