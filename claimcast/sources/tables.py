"""Typed scans of the warehouse extracts.

Every input is read into its declared schema (``claimcast.schemas``): columns
are taken by name, and a missing column or a stored type that cannot be read as
the declared one fails the read instead of silently yielding NULLs. Nothing is
trimmed, case-folded, filtered or de-duplicated here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcast import schemas
from claimcast.sources.footers import SchemaMismatchError, check_footers, require_columns
from claimcast.sources.versions import files_version, rows_version
from claimcast.storage import Location


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name and cast them to the
    declared types, failing on a missing or incompatible column."""
    require_columns(df.schema, schema.fields, table)
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select([f.name if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan the extract ``name`` stored at ``path`` into its declared schema.

    Stored types come from the Parquet footers (no type guessing), and every
    file's footer must have every declared column: see ``sources.footers``.
    Files may differ in column order, extra columns and narrower numbers. The
    result carries exactly the declared columns and types, so filters and
    column pruning still reach the scan. Other formats are checked by the one
    schema that Spark reports for them.
    """
    schema = schemas.INPUT_SCHEMAS[name]
    entry = Location(spark, path).entry()
    if fmt != "parquet" or (entry is not None and not entry.is_folder):
        return conform(spark.read.format(fmt).load(path), schema, name)
    table = spark.read.schema(schema).parquet(path)
    check_footers(spark, path, schema, name)
    return table.select(schema.names)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """A header-bearing CSV file with columns taken by header name, whatever
    their order, and cast to the declared types.

    Every field is read as text (nothing is inferred) and then cast; under ANSI
    mode a value that does not parse fails the read instead of becoming NULL.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatchError(f"{table}: missing column(s) {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_plan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Planned policies in force by month: ``report_month`` as the first of its
    month and ``pif`` as a double, columns taken by name."""
    if fmt == "csv":
        raw = read_csv_by_name(spark, path, schemas.FINANCE_PLAN, "finance_plan")
    else:
        raw = read_table(spark, path, "finance_plan", fmt)
    return raw.select(
        F.trunc(F.col("report_month"), "month").alias("report_month"),
        F.col("pif").cast("double").alias("pif"),
    )


def read_selected_pattern(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A hand-picked reporting pattern under the fitted pattern's column names,
    taken as given (not renormalised, recomputed or rounded)."""
    if fmt == "csv":
        raw = read_csv_by_name(spark, path, schemas.SELECTED_PATTERN, "selected_pattern")
    else:
        raw = read_table(spark, path, "selected_pattern", fmt)
    return selected_as_pattern(raw)


def read_loss_ratios(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Loss ratios by peril group and accident month, as the user supplies them.
    Any day of a month stands for that month."""
    if fmt == "csv":
        raw = read_csv_by_name(spark, path, schemas.LOSS_RATIOS, "loss_ratios")
    else:
        raw = read_table(spark, path, "loss_ratios", fmt)
    return raw.withColumn("accident_month", F.trunc("accident_month", "month"))


def selected_as_pattern(selected: DataFrame) -> DataFrame:
    return selected.select(
        "peril_group",
        "lag_month",
        F.col("percent_reported_by_lag_month").alias("percent_report_by_lag_month_select"),
        "cumulative_percent_reported_by_lag_month",
    )


@dataclass(frozen=True)
class ForecastInputs:
    """The input tables of a forecast, each already in its declared schema.

    A job loads only the tables it reads; the others stay ``None``. ``plan``
    and ``selected_pattern`` are only needed by the stages that use them;
    ``policies`` and ``policy_groups`` only by the policy-inception join, and
    the two archives by reviews of earlier forecasts.
    """

    claims: DataFrame | None = None
    cat_overrides: DataFrame | None = None
    peril_map: DataFrame | None = None
    premiums: DataFrame | None = None
    expense_loads: DataFrame | None = None
    policies: DataFrame | None = None
    policy_groups: DataFrame | None = None
    policy_movements: DataFrame | None = None
    plan: DataFrame | None = None
    selected_pattern: DataFrame | None = None
    claims_archive: DataFrame | None = None
    finance_plan_archive: DataFrame | None = None
    loaded: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict, repr=False)

    def version(self, name: str) -> str:
        """What tells this state of a table from any other: the files it was
        loaded from or, if the caller built or replaced it, its rows."""
        table = getattr(self, name)
        as_loaded, version = self.loaded.get(name, (None, ""))
        return version if table is as_loaded else rows_version(table)

    def all_snapshots(self) -> DataFrame:
        """The claims of the current extract and of the archive together."""
        return self.claims if self.claims_archive is None else self.claims.unionByName(self.claims_archive)


TABLE_NAMES = (
    "claims",
    "cat_overrides",
    "peril_map",
    "premiums",
    "expense_loads",
    "policies",
    "policy_groups",
    "policy_movements",
    "finance_plan",
    "selected_pattern",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_inputs(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> ForecastInputs:
    """Read the extracts stored as ``{root}/{name}.parquet``; tables left out of
    ``names`` stay ``None``. Footers are checked now, all tables at once; no rows
    are scanned until a job needs them."""

    def load(name: str) -> tuple[str, tuple[DataFrame, str]]:
        path = table_path(root, name)
        # The version comes first: a file that arrives in between then makes saved stages stale, never wrongly current.
        version = files_version(spark, path)
        return ("plan", (read_plan(spark, path), version)) if name == "finance_plan" else (
            name, (read_table(spark, path, name), version)
        )

    with ThreadPoolExecutor(len(TABLE_NAMES)) as pool:
        loaded = dict(pool.map(load, names))
    return ForecastInputs(loaded=loaded, **{name: table for name, (table, _) in loaded.items()})
