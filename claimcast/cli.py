"""Command-line entry point: run the forecast for one date and any peril
groups, for use from a scheduler or ``spark-submit``.

    python -m claimcast --tables /data/extracts --stages /data/claimcast/stages \\
        --forecast-date 2027-01-07 --peril Water --padded-source tpa_feed --excluded-carrier cr09

Stages go to the stage store; the final forecast is printed (``--show``) or only
written there. ``--loss-ratios`` also prints ultimate losses and severities.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimcast.config import (
    DEFAULT_CAT_PERILS,
    DEFAULT_HORIZON_MONTHS,
    DEFAULT_HORIZONS,
    DEFAULT_ROUNDING_OFFSET,
    PATTERN_METHODS,
    ForecastConfig,
)
from claimcast.operators.exposure import MEASURE_NAMES
from claimcast.plans.forecast import ForecastRun, forecast_claim_counts
from claimcast.plans.studies import DEFAULT_PREMIUM_MEASURE, project_severity
from claimcast.schemas import STAGES
from claimcast.session import configure, workspaces_removed
from claimcast.sources.tables import load_inputs, read_loss_ratios, read_plan, read_selected_pattern, table_path


# The extracts a forecast reads; the policy tables only serve the inception report.
FORECAST_TABLES = (
    "claims",
    "cat_overrides",
    "peril_map",
    "premiums",
    "expense_loads",
    "policy_movements",
    "finance_plan",
)


def _horizon(text: str) -> tuple[str, int]:
    group, _, months = text.rpartition("=")
    if not group:
        raise argparse.ArgumentTypeError("expected GROUP=MONTHS")
    return group, int(months)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="claimcast", description="Monthly claim-count forecast per peril group.")
    p.add_argument("--tables", required=True, help="folder holding {table}.parquet extracts")
    p.add_argument("--stages", required=True, help="stage store root")
    p.add_argument("--forecast-date", required=True, help="ISO date; the forecast starts at its month")
    p.add_argument("--peril", action="append", help="peril group to run (repeatable); all groups if omitted")
    p.add_argument("--padded-source", action="append", default=[], help="source system with zero-padded claim numbers")
    p.add_argument("--excluded-carrier", action="append", default=[], help="carrier left out of exposure")
    p.add_argument("--experience-start", default="2019-01-01", help="first month of the frequency statistics")
    p.add_argument("--through", choices=STAGES, default="forecast", help="stop after this stage")
    p.add_argument("--resume", action="store_true", help="reuse the date's stages whose inputs and settings are unchanged")
    p.add_argument(
        "--selected-pattern", nargs="?", const="", metavar="CSV", help="use the hand-picked pattern: a CSV file, or the extract"
    )
    p.add_argument(
        "--horizon",
        action="append",
        type=_horizon,
        metavar="GROUP=MONTHS",
        help="emergence horizon (repeatable); other groups keep theirs",
    )
    p.add_argument("--default-horizon", type=int, default=DEFAULT_HORIZON_MONTHS, help="months for all other peril groups")
    p.add_argument("--cat-peril", action="append", help="raw peril that is a catastrophe (repeatable); replaces the defaults")
    p.add_argument("--premium-snapshot", help="ISO date of the premium snapshot; the valuation date if omitted")
    p.add_argument(
        "--pattern-population",
        choices=("own", "mapped"),
        default="own",
        help="fit the pattern on the claims' own peril groups, or on the mapped ones that the later stages use",
    )
    p.add_argument("--pattern-method", choices=PATTERN_METHODS, default="pooled", help="how the pattern is fitted")
    p.add_argument("--plan", help="finance plan as a CSV file, in place of the finance_plan extract")
    p.add_argument("--keep-zero-claim-months", action="store_true", help="count months without same-month claims as zero")
    p.add_argument("--fill-missing-runoff", action="store_true", help="count plan months without run-off as zero run-off")
    p.add_argument(
        "--rounding-offset", type=float, default=DEFAULT_ROUNDING_OFFSET, help="added to each run-off cell before rounding down"
    )
    p.add_argument(
        "--loss-ratios", metavar="CSV", help="loss ratios by peril group and accident month: print losses and severities"
    )
    p.add_argument(
        "--premium-measure", choices=MEASURE_NAMES, default=DEFAULT_PREMIUM_MEASURE, help="premium that the loss ratios apply to"
    )
    p.add_argument("--show", action="store_true", help="print the final forecast")
    args = p.parse_args(argv)
    if args.loss_ratios and args.through in ("pattern", "frequency"):
        p.error("--loss-ratios needs the ultimates stage")
    return args


def config_from_args(args: argparse.Namespace) -> ForecastConfig:
    return ForecastConfig(
        forecast_date=args.forecast_date,
        perils=tuple(args.peril) if args.peril else None,
        padded_sources=tuple(args.padded_source),
        excluded_carriers=tuple(args.excluded_carrier),
        experience_start=args.experience_start,
        horizons=dict([*DEFAULT_HORIZONS, *(args.horizon or ())]),
        default_horizon=args.default_horizon,
        cat_perils=tuple(args.cat_peril or DEFAULT_CAT_PERILS),
        premium_snapshot=args.premium_snapshot,
        pattern_peril_source="mapped" if args.pattern_population == "mapped" else "native",
        pattern_strip="leading" if args.pattern_population == "mapped" else "both",
        pattern_method=args.pattern_method,
        rounding_offset=args.rounding_offset,
        keep_zero_claim_months=args.keep_zero_claim_months,
        fill_missing_runoff=args.fill_missing_runoff,
    )


def run_forecast(spark: SparkSession, args: argparse.Namespace) -> ForecastRun:
    """The run that the parsed arguments describe."""
    tables = [t for t in FORECAST_TABLES if t != "finance_plan" or not args.plan]
    inputs = load_inputs(spark, args.tables, tables)
    if args.plan:
        inputs = replace(inputs, plan=read_plan(spark, args.plan, fmt="csv"))
    pattern = None
    if args.selected_pattern:
        pattern = read_selected_pattern(spark, args.selected_pattern, fmt="csv")
    elif args.selected_pattern is not None:
        pattern = read_selected_pattern(spark, table_path(args.tables, "selected_pattern"))
    return forecast_claim_counts(
        spark, inputs, config_from_args(args), args.stages, resume=args.resume, pattern=pattern, through=args.through
    )


def run_severity(spark: SparkSession, args: argparse.Namespace, run: ForecastRun) -> DataFrame:
    """Losses and severities of a run's ultimates, by the loss ratios that the arguments name."""
    ledger = load_inputs(spark, args.tables, ("premiums", "expense_loads"))
    ratios = read_loss_ratios(spark, args.loss_ratios)
    rows = project_severity(ledger, config_from_args(args), run.stages["ultimates"], ratios, args.premium_measure)
    return rows.orderBy("peril_group", "accident_month")


def _print(rows: DataFrame) -> None:
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    spark = configure(SparkSession.builder.appName("claimcast").getOrCreate())
    with workspaces_removed():
        run = run_forecast(spark, args)
        if args.show:
            _print(run.ordered(args.through))
        if args.loss_ratios:
            _print(run_severity(spark, args, run))
    return 0
