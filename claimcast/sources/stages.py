"""Stage store: stage results kept by forecast date and peril group.

Each stage (pattern, ultimates, run-off, frequency, forecast) lives in its own
folder under a store root, as header-bearing CSV that holds result rows and
nothing else, so any tool can read it::

    {root}/{stage}/forecast_date=2027-01-07/peril_group=Water/part-....csv
    {root}/{stage}/forecast_date=2027-01-07/_manifest/000000000001-....json

A write replaces only the (forecast date, peril group) pairs that it covers.
After the data it adds a record to the date's manifest: the groups it finished,
also those without rows, each group's files, and the fingerprint of the inputs.
A group is complete when its files are those of its latest record. So a run that
stops at any point leaves each group either complete or plainly not, and runs
for different groups of one date can go side by side.

Reads apply the stage's declared schema (types are never inferred) and list only
the folder of the date they ask for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcast import schemas
from claimcast.config import as_date
from claimcast.functions import date_lit
from claimcast.storage import CommitLog, Location

MANIFEST = "_manifest"
# Spark's folder name for an empty partition value. Stages hold no NULL groups, so it means the empty string.
EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"


class IncompleteStageError(RuntimeError):
    """A group's stored files are not those that its manifest lists."""


def stage_path(root: str, stage: str) -> str:
    if stage not in schemas.STAGE_SCHEMAS:
        raise ValueError(f"unknown stage {stage!r}; stages are {sorted(schemas.STAGE_SCHEMAS)}")
    return f"{root.rstrip('/')}/{stage}"


def _date_folder(spark: SparkSession, root: str, stage: str, forecast_date: dt.date | str) -> Location:
    return Location(spark, f"{stage_path(root, stage)}/forecast_date={as_date(forecast_date)}")


def _group_folders(date: Location) -> dict[str, Location]:
    names = [e.name for e in date.entries() if e.name.startswith("peril_group=")]
    return {unquote(name.partition("=")[2].replace(EMPTY_NAME, "")): date / name for name in names}


def _data_files(folder: Location) -> dict[str, int]:
    return {e.name: e.size for e in folder.entries() if not e.name.startswith(("_", "."))}


def _stored_files(date: Location) -> dict[str, dict[str, int]]:
    """Name and size of every group's data files. Spark names them anew in each write."""
    return {group: _data_files(folder) for group, folder in _group_folders(date).items()}


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Manifest:
    """What a stage holds for one date.

    ``complete`` maps each finished group to the fingerprint of its inputs (None
    if the writer gave none). ``damaged`` groups were finished once, but their
    files have changed since. ``all_groups`` is the fingerprint of the latest
    run over every group: for its inputs, groups not named here have no rows.
    """

    complete: dict[str, str | None]
    damaged: set[str]
    all_groups: str | None

    def current(self, fingerprint: str) -> set[str]:
        """The groups whose stored rows come from these inputs."""
        return {group for group, stored in self.complete.items() if stored == fingerprint}

    def covers(self, groups: Iterable[str] | None, fingerprint: str) -> bool:
        """Whether the result of these inputs is known for ``groups``, or for every group if None."""
        stale = (self.complete.keys() | self.damaged) - self.current(fingerprint)
        if groups is None:
            return self.all_groups == fingerprint and not stale
        return all(g not in stale and (g in self.complete or self.all_groups == fingerprint) for g in groups)


def _manifest(date: Location) -> Manifest:
    listed, all_groups = {}, None
    for record in CommitLog(date / MANIFEST).newest_first():
        listed = record["groups"] | listed
        if record["all_groups"]:
            all_groups = record["fingerprint"]
            break
    stored = _stored_files(date)
    complete = {g: entry["fingerprint"] for g, entry in listed.items() if entry["files"] == stored.get(g, {})}
    return Manifest(complete, listed.keys() - complete.keys(), all_groups)


def read_manifest(spark: SparkSession, root: str, stage: str, forecast_date: dt.date | str) -> Manifest:
    """The state of a stage on a forecast date, from listings and manifest alone: no Spark job runs."""
    return _manifest(_date_folder(spark, root, stage, forecast_date))


def completed_groups(spark: SparkSession, root: str, stage: str, forecast_date: dt.date | str) -> dict[str, str | None]:
    """The peril groups a stage is complete for on a forecast date, rows or not,
    each with the fingerprint of the run that wrote it."""
    return read_manifest(spark, root, stage, forecast_date).complete


def order_for_report(df: DataFrame, stage: str) -> DataFrame:
    """A stage result in its report order: pattern by lag, ultimates by age,
    run-off by month, frequency by month with NULL months last, forecast by
    month; each within its peril group."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in schemas.STAGE_ORDER[stage]])


def write_stage(
    df: DataFrame,
    root: str,
    stage: str,
    forecast_date: dt.date | str,
    covered: Iterable[str] | None = (),
    fingerprint: str | None = None,
    kept: Iterable[str] = (),
) -> None:
    """Write a stage result for one forecast date, replacing only the peril
    groups it holds and the ``covered`` ones, which may have no rows now.

    ``covered=None`` stands for every group, stored ones included. The covered
    groups are recorded with ``fingerprint``. ``kept`` groups are known to be
    stored with that fingerprint already and stay untouched.

    Rows go out in the stage's report order (lags, ages or months ascending),
    one file per peril group; stage results are aggregates, so a group's file
    stays small at any input size.
    """
    date, schema, kept = _date_folder(df.sparkSession, root, stage, forecast_date), schemas.STAGE_SCHEMAS[stage], set(kept)
    rows = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    if kept:
        rows = rows.where(~F.col("peril_group").isin(sorted(kept)))
    rows = rows.repartition("peril_group").sortWithinPartitions(*[F.asc_nulls_last(c) for c in schemas.STAGE_ORDER[stage]])
    before = _stored_files(date)
    rows.write.option("partitionOverwriteMode", "dynamic").partitionBy("peril_group").csv(date.uri, mode="overwrite", header=True)

    folders = _group_folders(date)
    files = {group: _data_files(folder) for group, folder in folders.items()}
    written = {group for group in files if files[group] != before.get(group)}
    answered = set(files if covered is None else covered) | kept
    for group in (answered - written - kept) & files.keys():
        # Its rows of an earlier run give way to a header alone.
        _no_rows(df.sparkSession, schema).drop("peril_group").write.csv(folders[group].uri, mode="overwrite", header=True)
        files[group] = _data_files(folders[group])
    groups = {g: {"files": files.get(g, {}), "fingerprint": fingerprint if g in answered else None} for g in answered | written}
    CommitLog(date / MANIFEST).append({"all_groups": covered is None, "fingerprint": fingerprint, "groups": groups})


def read_stage(
    spark: SparkSession,
    root: str,
    stage: str,
    forecast_date: dt.date | str,
    perils: Iterable[str] | None = None,
    with_forecast_date: bool = False,
) -> DataFrame:
    """Read back a stage for one forecast date (and optionally some peril
    groups) with its declared schema.

    A date or group whose write never finished gives no rows. A group whose
    files changed after it was finished raises ``IncompleteStageError``; running
    or resuming its forecast writes it anew.
    """
    date, schema = _date_folder(spark, root, stage, forecast_date), schemas.STAGE_SCHEMAS[stage]
    manifest = _manifest(date)
    wanted = set(manifest.complete.keys() | manifest.damaged if perils is None else perils)
    if wanted & manifest.damaged:
        raise IncompleteStageError(f"{date.uri}: the files of {sorted(wanted & manifest.damaged)} are not those of the manifest")
    groups = sorted(wanted & manifest.complete.keys())
    rows = _no_rows(spark, schema)
    if groups:
        stored = T.StructType([f for f in schema.fields if f.name != "peril_group"] + [schema["peril_group"]])
        rows = spark.read.csv(date.uri, schema=stored, header=True, mode="FAILFAST")
        rows = rows.withColumn(
            "peril_group", F.expr("if(peril_group is null, '', peril_group)")
        ).where(F.col("peril_group").isin(groups))
    day = [date_lit(as_date(forecast_date)).alias("forecast_date")] if with_forecast_date else []
    return rows.select(*day, *schema.names)


def stored_dates(spark: SparkSession, root: str, stage: str) -> list[dt.date]:
    """The forecast dates that have a folder in a stage, oldest first."""
    names = [e.name for e in Location(spark, stage_path(root, stage)).entries()]
    return [as_date(name.partition("=")[2]) for name in names if name.startswith("forecast_date=")]


def read_all_stage_rows(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """Every row of a stage, all forecast dates, with ``forecast_date`` first."""
    dates = stored_dates(spark, root, stage) or [dt.date.min]
    return reduce(DataFrame.union, (read_stage(spark, root, stage, day, with_forecast_date=True) for day in dates))
