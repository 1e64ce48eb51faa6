"""Settings of the home-insurance book the ready-made jobs run for, and the
helpers they share.

The book's claims arrive from three source systems, of which ``tpa_feed`` pads
claim numbers with zeros to 12 characters; carrier ``cr09`` is run off and is
left out of exposure. The forecast is made each month for the month that
follows the latest month-end snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig
from claimcast.session import configure, new_workspace
from claimcast.sources.tables import ForecastInputs, load_inputs

FORECAST_DATE = dt.date(2027, 1, 7)
PADDED_SOURCES = ("tpa_feed",)
EXCLUDED_CARRIERS = ("cr09",)
EXPERIENCE_START = dt.date(2019, 1, 1)

# Month-end claims snapshots, oldest first, and the two latest premium snapshots.
CLAIM_SNAPSHOTS = (dt.date(2026, 10, 31), dt.date(2026, 11, 30), dt.date(2026, 12, 31))
PREMIUM_SNAPSHOTS = (dt.date(2026, 11, 30), dt.date(2026, 12, 31))

# Forecast dates whose valuation dates are the three claims snapshots.
SNAPSHOT_FORECAST_DATES = (dt.date(2026, 11, 7), dt.date(2026, 12, 7), dt.date(2027, 1, 7))

# Peril groups chosen by the peril-filter job.
CHOSEN_PERILS = ("Water", "Wind")

BOOK = ForecastConfig(
    forecast_date=FORECAST_DATE,
    padded_sources=PADDED_SOURCES,
    excluded_carriers=EXCLUDED_CARRIERS,
    experience_start=EXPERIENCE_START,
)

CLAIM_TABLES = ("claims", "cat_overrides", "peril_map")
MODEL_TABLES = (
    "claims",
    "cat_overrides",
    "peril_map",
    "premiums",
    "expense_loads",
    "policy_movements",
    "finance_plan",
)


def inputs(spark: SparkSession, root: str, names: tuple[str, ...] = MODEL_TABLES) -> ForecastInputs:
    configure(spark)
    return load_inputs(spark, root, names)


def workspace(spark: SparkSession, name: str) -> str:
    return new_workspace(spark, name)


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
