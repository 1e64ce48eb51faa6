"""The stage store's files and manifest: what other tools see, and what a stop at any point leaves."""

import csv
import datetime as dt
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimcast import schemas, session
from claimcast.sources import IncompleteStageError, completed_groups, order_for_report, read_manifest, read_stage, stored_dates, write_stage
from claimcast.storage import CommitLog

JAN = dt.date(2027, 1, 7)


def runoff(spark, **counts):
    return spark.createDataFrame([(group, dt.date(2027, 1, 1), n) for group, n in counts.items()], schemas.RUNOFF)


def stored(spark, root, perils=None):
    return {r.peril_group: r.claim_count_projection for r in read_stage(spark, root, "runoff", JAN, perils).collect()}


def csv_rows(root, stage, group):
    (path,) = glob.glob(f"{root}/{stage}/forecast_date={JAN}/peril_group={group}/*.csv")
    with open(path) as file:
        return list(csv.reader(file))


def test_files_hold_result_rows_only_and_empty_groups_are_complete(spark, scratch):
    write_stage(runoff(spark, Water=1.0, Wind=2.0), scratch, "runoff", JAN, None, "first")
    write_stage(runoff(spark, Water=3.0), scratch, "runoff", JAN, ("Water", "Wind", "Fire"), "second")
    assert csv_rows(scratch, "runoff", "Water") == [["report_month", "claim_count_projection"], ["2027-01-01", "3.0"]]
    assert csv_rows(scratch, "runoff", "Wind") == [["report_month", "claim_count_projection"]]
    assert completed_groups(spark, scratch, "runoff", JAN) == dict.fromkeys(("Water", "Wind", "Fire"), "second")
    assert stored(spark, scratch) == {"Water": 3.0} and stored(spark, scratch, ["Fire"]) == {}
    manifest = read_manifest(spark, scratch, "runoff", JAN)
    assert manifest.covers(["Fire", "Wind"], "second") and manifest.covers(["Theft"], "first")
    assert not any([manifest.covers(None, "first"), manifest.covers(None, "second"), manifest.covers(["Theft"], "second")])


def test_run_over_all_groups_without_any_row_is_complete(spark, scratch):
    write_stage(runoff(spark), scratch, "runoff", JAN, None, "nothing")
    assert read_manifest(spark, scratch, "runoff", JAN).covers(None, "nothing") and stored(spark, scratch) == {}


def test_stop_between_data_and_manifest_is_never_taken_for_a_result(spark, scratch, monkeypatch):
    write_stage(runoff(spark, Water=1.0, Wind=2.0), scratch, "runoff", JAN, None, "old")
    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "append", lambda log, record: None)
        write_stage(runoff(spark, Water=5.0, Fire=6.0), scratch, "runoff", JAN, ("Water", "Fire"), "new")
    manifest = read_manifest(spark, scratch, "runoff", JAN)
    assert (manifest.complete, manifest.damaged, manifest.covers(None, "old")) == ({"Wind": "old"}, {"Water"}, False)
    assert stored(spark, scratch, ["Wind", "Fire"]) == {"Wind": 2.0}
    with pytest.raises(IncompleteStageError, match="Water"):
        stored(spark, scratch)
    write_stage(runoff(spark, Water=1.0, Wind=9.0), scratch, "runoff", JAN, None, "old", kept=["Wind"])
    assert stored(spark, scratch) == {"Water": 1.0, "Wind": 2.0}
    assert read_manifest(spark, scratch, "runoff", JAN).covers(None, "old")


def test_read_lists_only_its_own_date(spark, scratch):
    write_stage(runoff(spark, Water=1.0), scratch, "runoff", JAN)
    # A layout that fails any listing of the whole stage.
    os.makedirs(other := f"{scratch}/runoff/forecast_date=2026-12-07/region=x")
    with open(f"{other}/rows.csv", "w") as file:
        file.write("not,a,stage\n")
    rows = read_stage(spark, scratch, "runoff", JAN)
    assert rows.count() == 1 and all(f"forecast_date={JAN}" in name for name in rows.inputFiles())
    assert stored_dates(spark, scratch, "runoff") == [dt.date(2026, 12, 7), JAN]


def test_groups_with_odd_names_written_side_by_side(spark, scratch):
    counts = {"007": 1.0, "a/b=c%20": 2.0, "Sturm & Hagel ä": 3.0, "[*]": 4.0}
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda g: write_stage(runoff(spark, **{g: counts[g]}), scratch, "runoff", JAN, [g], "same"), counts))
    assert stored(spark, scratch) == counts


@pytest.mark.parametrize(
    "stage, column, values",
    [
        ("pattern", "lag_month", [-1, 0, 2, 10, None]),
        ("ultimates", "accident_month_age", [-2, 0, 9, 11, None]),
        *[(s, "report_month", [dt.date(2026, 12, 1), dt.date(2027, 2, 1), None]) for s in ("runoff", "frequency", "forecast")],
    ],
)
def test_report_order_with_nulls_last(spark, scratch, stage, column, values):
    schema = schemas.STAGE_SCHEMAS[stage]
    want = [(group, value) for group in ("Fire", "Water") for value in values]
    rows = spark.createDataFrame(
        [dict.fromkeys(schema.names) | {"peril_group": g, column: v} for g, v in want[::-1]], schema
    ).repartition(3)
    assert [(r.peril_group, r[column]) for r in order_for_report(rows, stage).collect()] == want
    write_stage(rows, scratch, stage, JAN)
    header, *lines = csv_rows(scratch, stage, "Water")
    assert [line[header.index(column)] for line in lines] == ["" if v is None else str(v) for v in values]
    assert read_stage(spark, scratch, stage, JAN).count() == len(want)


def test_only_workspaces_of_the_block_are_removed(spark):
    local = lambda uri: uri.removeprefix("file:")
    earlier = session.new_workspace(spark, "kept")
    session.materialize(spark.range(1), earlier)
    with session.workspaces_removed():
        inside = session.new_workspace(spark, "gone")
        assert session.materialize(spark.range(3), inside).count() == 3
    assert os.path.exists(local(earlier)) and not os.path.exists(local(inside))


def test_cluster_without_a_shared_folder_is_refused(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default=None: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(spark)
