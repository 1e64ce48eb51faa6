"""Run parameters of a claim-count forecast.

A forecast is fixed by one forecast date; every other date the model uses is
derived from it:

* ``forecast_month`` (M): first day of the forecast date's month, the first
  month that is forecast.
* ``valuation_date`` (V): the day before M. It selects the claims snapshot
  (``date_knowledge = V``) and, by default, the premium snapshot.

Peril groups are data, not parameters: one run covers every group unless
``perils`` narrows it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from typing import Mapping

# Emergence horizon in months by peril group; groups not listed use
# ``default_horizon``. Water claims emerge within a year, others within 18 months.
DEFAULT_HORIZONS: tuple[tuple[str, int], ...] = (("Water", 12),)
DEFAULT_HORIZON_MONTHS = 18

# Raw perils that are catastrophe perils unless a reviewed flag says otherwise.
DEFAULT_CAT_PERILS: tuple[str, ...] = ("wind", "hail")

# Rounding offset of run-off cells: floor(x + 0.6) rounds up from a fraction of 0.4.
DEFAULT_ROUNDING_OFFSET = 0.6

DEFAULT_EXPERIENCE_START = dt.date(2019, 1, 1)

STRIP_MODES = ("both", "leading")
PERIL_SOURCES = ("native", "mapped")
PATTERN_METHODS = ("pooled", "chain_ladder")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_start_of(value: dt.date | str) -> dt.date:
    return as_date(value).replace(day=1)


def valuation_date_of(forecast_date: dt.date | str) -> dt.date:
    return month_start_of(forecast_date) - dt.timedelta(days=1)


@dataclass(frozen=True)
class ForecastConfig:
    """Everything a forecast run needs besides its input tables.

    Defaults reproduce the model as it was specified; the switches named below
    select documented alternatives.

    * ``perils``: peril groups to run, compared case-sensitively; ``None`` runs
      every group found in the data.
    * ``horizons`` / ``default_horizon``: emergence horizon H per peril group.
    * ``cat_perils``: raw perils that are catastrophes unless reviewed otherwise.
    * ``padded_sources``: source systems whose claim numbers carry zero padding
      that must be stripped before matching the catastrophe overrides.
    * ``excluded_carriers``: carriers left out of the premium ledger.
    * ``premium_snapshot``: premium ``date_knowledge``; defaults to V.
    * ``experience_start``: first month of the frequency experience window.
    * ``pattern_strip``: ``'both'`` strips zeros from both ends of padded claim
      numbers for the pattern fit, ``'leading'`` only leading zeros.
    * ``pattern_peril_source``: ``'native'`` fits the pattern on the claim's own
      ``peril_group``; ``'mapped'`` on the peril map's group, like every other
      stage.
    * ``pattern_method``: ``'pooled'`` takes each lag's share of all claims;
      ``'chain_ladder'`` compares two lags only in accident months that have
      seen both.
    * ``keep_zero_claim_months``: count exposure months without same-month
      claims as zero-frequency months in the statistics.
    * ``fill_missing_runoff``: treat plan months without run-off as zero run-off.
    """

    forecast_date: dt.date
    perils: tuple[str, ...] | None = None
    horizons: tuple[tuple[str, int], ...] = DEFAULT_HORIZONS
    default_horizon: int = DEFAULT_HORIZON_MONTHS
    cat_perils: tuple[str, ...] = DEFAULT_CAT_PERILS
    padded_sources: tuple[str, ...] = ()
    excluded_carriers: tuple[str, ...] = ()
    premium_snapshot: dt.date | None = None
    experience_start: dt.date = DEFAULT_EXPERIENCE_START
    rounding_offset: float = DEFAULT_ROUNDING_OFFSET
    pattern_strip: str = "both"
    pattern_peril_source: str = "native"
    keep_zero_claim_months: bool = False
    fill_missing_runoff: bool = False
    pattern_method: str = "pooled"

    def __post_init__(self) -> None:
        object.__setattr__(self, "forecast_date", as_date(self.forecast_date))
        object.__setattr__(self, "experience_start", as_date(self.experience_start))
        if self.premium_snapshot is not None:
            object.__setattr__(self, "premium_snapshot", as_date(self.premium_snapshot))
        if self.perils is not None:
            perils = (self.perils,) if isinstance(self.perils, str) else tuple(self.perils)
            object.__setattr__(self, "perils", perils)
        if isinstance(self.horizons, Mapping):
            object.__setattr__(self, "horizons", tuple(self.horizons.items()))
        for name in ("cat_perils", "padded_sources", "excluded_carriers"):
            value = getattr(self, name)
            if isinstance(value, str):
                object.__setattr__(self, name, (value,))
            else:
                object.__setattr__(self, name, tuple(value))
        if self.pattern_strip not in STRIP_MODES:
            raise ValueError(f"pattern_strip must be one of {STRIP_MODES}")
        if self.pattern_peril_source not in PERIL_SOURCES:
            raise ValueError(f"pattern_peril_source must be one of {PERIL_SOURCES}")
        if self.pattern_method not in PATTERN_METHODS:
            raise ValueError(f"pattern_method must be one of {PATTERN_METHODS}")

    @property
    def forecast_month(self) -> dt.date:
        return month_start_of(self.forecast_date)

    @property
    def valuation_date(self) -> dt.date:
        return valuation_date_of(self.forecast_date)

    @property
    def premium_date(self) -> dt.date:
        return self.premium_snapshot or self.valuation_date

    @property
    def horizon_map(self) -> dict[str, int]:
        return dict(self.horizons)

    @property
    def max_horizon(self) -> int:
        return max([self.default_horizon, *self.horizon_map.values()])

    def horizon_for(self, peril_group: str) -> int:
        return self.horizon_map.get(peril_group, self.default_horizon)

    def with_(self, **changes) -> "ForecastConfig":
        """A copy with some fields changed."""
        return replace(self, **changes)
