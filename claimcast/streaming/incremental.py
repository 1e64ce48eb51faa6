"""Incremental versions of three model aggregates, kept current as rows arrive.

Each job reads a table as a stream of files, applies the same filters, lookups
and row expressions as the batch operator, and keeps the aggregate in Spark's
checkpointed state store. Every micro-batch publishes the complete aggregate, so
replaying a batch after a restart publishes the same result again: rows are
neither lost nor counted twice, whatever the arrival order or batch sizes.

A result is written to a new folder and marked as published afterwards, so
``read_output`` finds a whole one at every moment. The footers of newly arrived
files are checked first; a file that lacks a declared column stops the stream,
and the last good result stays.

The lookups (catastrophe overrides, expense loads) are static DataFrames joined
to every micro-batch.
"""

from __future__ import annotations

from collections import deque
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimcast import schemas
from claimcast.config import ForecastConfig
from claimcast.operators import claims as C
from claimcast.operators import exposure as X
from claimcast.sources.footers import ArrivalCheck
from claimcast.storage import Location, OwnFolder

PUBLISHED = "_PUBLISHED"
# Results that a stream keeps of its own, so that a reader of an earlier one can finish.
KEPT_RESULTS = 10


def _checked_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None
) -> tuple[DataFrame, ArrivalCheck]:
    check = ArrivalCheck(spark, source, schemas.INPUT_SCHEMAS[table], table)
    check()
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source), check


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream of an input table in its declared schema.

    ``source`` is a folder that receives files, or a glob naming them. Every file
    that is there already must have every declared column, or this raises
    ``SchemaMismatchError``.
    """
    return _checked_stream(spark, source, table, max_files_per_trigger)[0]


def _results(output: Location) -> list[str]:
    """Result folders, newest first."""
    return [e.name for e in reversed(output.entries()) if e.name.startswith("result-")]


class _Publisher:
    """Writes each micro-batch's result beside the earlier ones, and removes the oldest of those that it wrote itself."""

    def __init__(self, output: Location, check: ArrivalCheck, finish: Callable[[DataFrame], DataFrame] | None):
        self.output, self.check, self.finish = output, check, finish
        self.written: deque[OwnFolder] = deque()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.check()
        earlier = _results(self.output)
        number = int(earlier[0].split("-")[1]) + 1 if earlier else 1
        folder = OwnFolder(self.output.spark, self.output.uri, f"result-{number:012d}")
        (self.finish(batch) if self.finish else batch).write.parquet(folder.uri)
        folder.create(PUBLISHED, str(batch_id))
        self.written.append(folder)
        if len(self.written) > KEPT_RESULTS:
            self.written.popleft().remove()


def _start(
    aggregate: DataFrame,
    check: ArrivalCheck,
    checkpoint: str,
    output: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_Publisher(Location(aggregate.sparkSession, output), check, finish))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def claims_by_lag_aggregate(claims_stream: DataFrame, overrides: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Non-catastrophe claim count per peril group and lag over the valuation
    snapshot's rows: the claim's own peril group and the pattern fit's zero
    stripping, every lag (NULL included) kept."""
    classified = C.classified_claims(
        claims_stream, overrides, None, cfg, strip=cfg.pattern_strip, peril_source="native"
    )
    return C.exclude_catastrophes(classified).groupBy("peril_group", "lag_month").agg(
        F.sum("claim_count").alias("claim_count")
    )


def stream_claims_by_lag(
    spark: SparkSession,
    source: str,
    overrides: DataFrame,
    cfg: ForecastConfig,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep claims per peril group and lag current at ``output`` (Parquet) as
    claim files arrive in ``source``."""
    stream, check = _checked_stream(spark, source, "claims", max_files_per_trigger)
    return _start(
        claims_by_lag_aggregate(stream, overrides, cfg), check, checkpoint, output, None, available_now, processing_time
    )


def premium_measures_aggregate(premiums_stream: DataFrame, loads: DataFrame, cfg: ForecastConfig) -> DataFrame:
    ledger = X.filter_premium_ledger(premiums_stream, cfg.premium_date, cfg.excluded_carriers)
    return X.monthly_premium_measures(X.join_expense_loads(ledger, loads))


def stream_monthly_premium_measures(
    spark: SparkSession,
    source: str,
    loads: DataFrame,
    cfg: ForecastConfig,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the twelve monthly premium measures current at ``output`` as
    ledger files arrive in ``source``."""
    stream, check = _checked_stream(spark, source, "premiums", max_files_per_trigger)
    return _start(
        premium_measures_aggregate(stream, loads, cfg), check, checkpoint, output, None, available_now, processing_time
    )


def stream_policies_in_force(
    spark: SparkSession,
    source: str,
    cfg: ForecastConfig,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep policies in force per month current at ``output`` as movement
    rows are posted. A late row updates its month's net movement in the state
    store; each batch then recomputes the running total over the months, so
    every later month is revised too."""
    stream, check = _checked_stream(spark, source, "policy_movements", max_files_per_trigger)
    net = X.net_policy_movement(stream, through=cfg.forecast_month)
    return _start(net, check, checkpoint, output, X.policies_in_force, available_now, processing_time)


def read_output(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """The latest published result of one of these streams. Before the first one
    that is a table of ``schema`` without rows, or an error if no schema is given."""
    folder = Location(spark, output)
    latest = next((name for name in _results(folder) if (folder / name / PUBLISHED).entry()), None)
    if latest is not None:
        return (spark.read.schema(schema) if schema else spark.read).parquet((folder / latest).uri)
    if schema is None:
        raise FileNotFoundError(f"nothing is published in {output}")
    return spark.createDataFrame([], schema)
