"""Composed jobs: the forecast with its stage store, replays and reviews of
earlier forecasts, studies, month-end controls, monitoring reports and
data-quality audits."""

from claimcast.plans import audits, controls, forecast, monitoring, replay, reviews, studies
from claimcast.plans.forecast import (
    ForecastRun,
    forecast_claim_counts,
    forecast_single_peril,
    forecast_with_selected_pattern,
)

__all__ = [
    "ForecastRun",
    "audits",
    "controls",
    "forecast",
    "forecast_claim_counts",
    "forecast_single_peril",
    "forecast_with_selected_pattern",
    "monitoring",
    "replay",
    "reviews",
    "studies",
]
