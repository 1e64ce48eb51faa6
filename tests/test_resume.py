"""A resumed run equals a fresh one and recomputes exactly the stages whose inputs or settings changed."""

import dataclasses
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimcast import cli
from claimcast.config import ForecastConfig
from claimcast.jobs.settings import BOOK, MODEL_TABLES, inputs
from claimcast.plans.forecast import forecast_claim_counts
from claimcast.plans.lineage import stage_fingerprints
from claimcast.schemas import STAGES
from claimcast.sources import read_stage
from claimcast.sources.versions import files_version, rows_version

DEVELOPMENT = ("pattern", "ultimates", "runoff", "forecast")
#: For every setting another value, and the stages that depend on it.
SETTINGS = {
    "forecast_date": ("2026-12-07", STAGES),
    "perils": (("Water",), ()),
    "horizons": ({"Water": 9}, DEVELOPMENT),
    "default_horizon": (24, DEVELOPMENT),
    "cat_perils": (("wind",), STAGES),
    "padded_sources": ((), STAGES),
    "excluded_carriers": ((), ("frequency", "forecast")),
    "premium_snapshot": ("2026-11-30", ("frequency", "forecast")),
    "experience_start": ("2024-01-01", ("forecast",)),
    "rounding_offset": (0.5, ("runoff", "forecast")),
    "pattern_strip": ("leading", DEVELOPMENT),
    "pattern_peril_source": ("mapped", DEVELOPMENT),
    "pattern_method": ("chain_ladder", DEVELOPMENT),
    "keep_zero_claim_months": (True, ("forecast",)),
    "fill_missing_runoff": (True, ("forecast",)),
}
TABLES = {
    "claims": STAGES,
    "cat_overrides": STAGES,
    "peril_map": STAGES[1:],
    **dict.fromkeys(("premiums", "expense_loads", "policy_movements"), ("frequency", "forecast")),
    "plan": ("forecast",),
}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return inputs(spark, os.path.join(data_dir, "sf0.001"))


def changed(tables, other_tables, other_cfg):
    before, after = stage_fingerprints(tables, BOOK, STAGES), stage_fingerprints(other_tables, other_cfg, STAGES)
    return tuple(stage for stage in STAGES if before[stage] != after[stage])


def recomputed(run):
    return tuple(stage for stage in STAGES if run.computed[stage])


def test_every_setting_and_table_reaches_exactly_its_stages(tables):
    assert SETTINGS.keys() == {f.name for f in dataclasses.fields(ForecastConfig)}
    for name, (value, stages) in SETTINGS.items():
        assert changed(tables, tables, BOOK.with_(**{name: value})) == stages, name
    for name, stages in TABLES.items():
        assert changed(tables, dataclasses.replace(tables, **{name: getattr(tables, name).limit(1)}), BOOK) == stages, name
    assert changed(tables, tables, BOOK.with_(cat_perils=("hail", "wind"), premium_snapshot=BOOK.valuation_date)) == ()


def test_versions_follow_rows_and_files(spark, scratch):
    version = lambda *rows: rows_version(spark.createDataFrame(rows, "a int, b int"))
    assert version((1, None), (2, 3)) == version((2, 3), (1, None))
    assert len({version((1, None)), version((None, 1)), version((1, None), (1, None)), version()}) == 4
    spark.range(3).write.parquet(f"{scratch}/t")
    first = files_version(spark, f"{scratch}/t")
    assert files_version(spark, f"{scratch}/t") == first
    spark.range(3).write.mode("append").parquet(f"{scratch}/t")
    assert files_version(spark, f"{scratch}/t") != first


def test_new_plan_recomputes_only_the_forecast(spark, tables, scratch):
    old = forecast_claim_counts(spark, tables, BOOK, f"{scratch}/used").forecast.collect()
    doubled = dataclasses.replace(tables, plan=tables.plan.withColumn("pif", F.col("pif") * 2))
    resumed = forecast_claim_counts(spark, doubled, BOOK, f"{scratch}/used", resume=True)
    assert recomputed(resumed) == ("forecast",)
    assert resumed.forecast.collect() == forecast_claim_counts(spark, doubled, BOOK, f"{scratch}/fresh").forecast.collect() != old


def test_command_resumes_over_redelivered_files_and_mends_a_damaged_group(spark, data_dir, scratch, capsys):
    for name in MODEL_TABLES:
        shutil.copyfile(os.path.join(data_dir, "sf0.01", f"{name}.parquet"), f"{scratch}/{name}.parquet")
    argv = ["--tables", scratch, "--stages", f"{scratch}/stages", "--forecast-date", "2027-01-07", "--resume"]
    run = lambda *more: cli.run_forecast(spark, cli.parse_args([*argv, *more]))
    assert recomputed(run()) == STAGES and recomputed(run()) == ()
    movements = pq.read_table(f"{scratch}/policy_movements.parquet")
    pq.write_table(movements.slice(0, len(movements) // 2), f"{scratch}/policy_movements.parquet")
    assert recomputed(run()) == ("frequency", "forecast")

    folder, whole = f"{scratch}/stages/runoff/forecast_date=2027-01-07", sorted(
        read_stage(spark, f"{scratch}/stages", "runoff", "2027-01-07").collect()
    )
    others = lambda: {name for name in glob.glob(f"{folder}/*/*.csv") if "=Water/" not in name}
    untouched = others()
    (water,) = (n for n in os.listdir(f"{folder}/peril_group=Water") if n.endswith(".csv"))
    os.truncate(f"{folder}/peril_group=Water/{water}", 40)
    mended = run()
    assert recomputed(mended) == ("runoff",) and sorted(mended.stages["runoff"].collect()) == whole
    assert untouched and others() == untouched
    assert recomputed(run("--rounding-offset", "0.5")) == ("runoff", "forecast")

    month = read_stage(spark, f"{scratch}/stages", "ultimates", "2027-01-07", ["Water"]).first().accident_month
    with open(f"{scratch}/ratios.csv", "w") as file:
        file.write(f"loss_ratio,accident_month,peril_group\n0.25,{month.replace(day=15)},Water\n")
    assert cli.main([*argv, "--through", "ultimates", "--loss-ratios", f"{scratch}/ratios.csv"]) == 0
    header, *lines = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert [line[:2] for line in lines if line[header.index("loss_ratio")] == "0.25"] == [["Water", str(month)]]


def test_a_given_horizon_leaves_the_others_alone():
    required = ["--tables", "t", "--stages", "s", "--forecast-date", "2027-01-07"]
    horizons = lambda *more: cli.config_from_args(cli.parse_args([*required, *more])).horizon_map
    assert horizons("--horizon", "Fire=6") == {"Water": 12, "Fire": 6} and horizons("--horizon", "Water=9") == {"Water": 9}
