"""Every file of a table is held to the declared schema, in batch and stream reads. Rows are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimcast import schemas
from claimcast.config import ForecastConfig
from claimcast.sources import SchemaMismatchError, footers, read_table
from claimcast.streaming import incremental, read_output, read_stream, stream_policies_in_force

CFG = ForecastConfig(forecast_date="2027-01-07")
MONTH = dt.date(2026, 1, 1)


def write(path, **columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table({name: values for name, values in columns.items() if values is not None}), path)


def overrides(path, number, **changes):
    write(path, **{"claim_number": [number], "cat_ind": [True], "recoded_loss_date": [MONTH]} | changes)


def movement(path, **changes):
    counts = {name: [int(name == "number_of_activations")] for name in schemas.MOVEMENT_COUNTS}
    write(path, **{"target_month": [MONTH], "policy_id": [1], **counts, "posted_at": [dt.datetime(2026, 1, 2)]} | changes)


@pytest.mark.parametrize("faulty", (0, 17, 39))
@pytest.mark.parametrize(
    "fault, told", [({"cat_ind": None}, "missing column 'cat_ind'"), ({"claim_number": ["7"]}, "'claim_number' is string")]
)
def test_one_faulty_file_among_many_fails_the_read(spark, scratch, faulty, fault, told):
    for i in range(40):
        overrides(f"{scratch}/part {i:02d}[x].parquet", i, **(fault if i == faulty else {}))
    for read in (read_table, read_stream):
        with pytest.raises(SchemaMismatchError, match=f"part {faulty:02d}.*{told}"):
            read(spark, scratch, "cat_overrides")


def test_folder_without_files_is_no_empty_table(spark, scratch):
    with pytest.raises(SchemaMismatchError, match="no file"):
        read_table(spark, scratch, "cat_overrides")


def test_files_may_differ_in_order_width_and_extra_columns(spark, scratch):
    overrides(f"{scratch}/a.parquet", 0, claim_number=pa.array([1], pa.int32()))
    overrides(f"{scratch}/b.parquet", 2**40, reviewer=["someone"])
    write(f"{scratch}/c.parquet", recoded_loss_date=pa.array([None], pa.date32()), cat_ind=[False], claim_number=[3])
    table = read_table(spark, scratch, "cat_overrides")
    assert table.schema == schemas.CAT_OVERRIDES
    assert sorted(map(tuple, table.collect())) == [(1, True, MONTH), (3, False, None), (2**40, True, MONTH)]


def test_partition_column_counts_only_below_the_table(spark, scratch):
    for day in ("2026-01-01", "2026-02-01"):
        overrides(f"{scratch}/recoded_loss_date={day}/a.parquet", 1, recoded_loss_date=None)
    assert {r.recoded_loss_date.month for r in read_table(spark, scratch, "cat_overrides").collect()} == {1, 2}
    with pytest.raises(SchemaMismatchError, match="recoded_loss_date"):
        read_table(spark, f"{scratch}/recoded_loss_date=2026-01-01", "cat_overrides")


def test_only_one_file_of_each_layout_comes_back(spark, scratch):
    for i in range(30):
        overrides(f"{scratch}/{i:02d} %41.parquet", i, extra=[1] if i > 20 else None)
    examples = footers.layout_examples(footers.stored_files(spark, scratch).select("path"))
    assert [os.path.basename(p) for p in examples] == ["00 %41.parquet", "21 %41.parquet"]


def test_files_that_only_spark_can_open_are_checked_too(spark, scratch):
    overrides(f"{scratch}/a.parquet", 1)
    overrides(f"{scratch}/b.parquet", 2, cat_ind=None)
    spark.conf.set("fs.viewfs.mounttable.extracts.link./overrides", f"file://{scratch}")
    assert read_table(spark, "viewfs://extracts/overrides/a*", "cat_overrides").count() == 1
    with pytest.raises(SchemaMismatchError, match="b.parquet.*cat_ind"):
        read_table(spark, "viewfs://extracts/overrides", "cat_overrides")


def test_faulty_arrival_stops_a_running_stream_and_the_last_result_stays(spark, scratch):
    out = f"{scratch}/out"
    assert read_output(spark, out, "target_month date, pif bigint").count() == 0
    movement(f"{scratch}/landing/a.parquet")
    query = stream_policies_in_force(spark, f"{scratch}/landing", CFG, f"{scratch}/progress", out, available_now=False)
    try:
        query.processAllAvailable()
        movement(f"{scratch}/b.parquet", number_of_terminations=None)
        os.link(f"{scratch}/b.parquet", f"{scratch}/landing/b.parquet")
        with pytest.raises(StreamingQueryException, match="number_of_terminations"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert [tuple(r) for r in read_output(spark, out).collect()] == [(MONTH, 1)]


def test_a_whole_result_is_published_at_every_moment(spark, scratch, monkeypatch):
    out, seen, create = f"{scratch}/out", [], incremental.OwnFolder.create

    def read_just_before_publishing(folder, name, text):
        seen.append([r.pif for r in read_output(spark, out, "target_month date, pif bigint").collect()])
        create(folder, name, text)

    monkeypatch.setattr(incremental.OwnFolder, "create", read_just_before_publishing)
    monkeypatch.setattr(incremental, "KEPT_RESULTS", 2)
    for i in range(3):
        movement(f"{scratch}/landing/{i}.parquet")
    stream_policies_in_force(
        spark, f"{scratch}/landing", CFG, f"{scratch}/progress", out, max_files_per_trigger=1
    ).awaitTermination()
    assert seen == [[], [1], [2]] and read_output(spark, out).first().pif == 3 and len(os.listdir(out)) == 2
