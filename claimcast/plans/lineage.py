"""What each stage of a forecast is made from, and fingerprints of exactly that.

A stage's fingerprint covers the versions of the tables it reads, the settings it uses and the fingerprints of the stages
before it. A saved stage is reused only under the same fingerprint. So a new finance plan recomputes the forecast stage
alone, a restated premium ledger the frequency and the forecast, and a changed override everything.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimcast.config import ForecastConfig
from claimcast.schemas import STAGES
from claimcast.sources.tables import ForecastInputs
from claimcast.sources.versions import digest, rows_version


@dataclass(frozen=True)
class Recipe:
    """Input tables, ``ForecastConfig`` attributes and earlier stages of one stage."""

    tables: tuple[str, ...]
    settings: tuple[str, ...]
    stages: tuple[str, ...] = ()


def recipe(stage: str, cfg: ForecastConfig) -> Recipe:
    claims, mapped = ("claims", "cat_overrides"), ("claims", "cat_overrides", "peril_map")
    population, horizon = ("valuation_date", "cat_perils", "padded_sources"), ("horizon_map", "default_horizon")
    return {
        "pattern": Recipe(
            mapped if cfg.pattern_peril_source == "mapped" else claims,
            (*population, *horizon, "pattern_strip", "pattern_peril_source", "pattern_method"),
        ),
        "ultimates": Recipe(mapped, (*population, *horizon), ("pattern",)),
        "runoff": Recipe((), ("rounding_offset",), ("pattern", "ultimates")),
        "frequency": Recipe(
            (*mapped, "premiums", "expense_loads", "policy_movements"), (*population, "premium_date", "excluded_carriers")
        ),
        "forecast": Recipe(
            ("plan",), ("experience_start", "keep_zero_claim_months", "fill_missing_runoff"), ("runoff", "frequency")
        ),
    }[stage]


def stages_through(stage: str, cfg: ForecastConfig) -> list[str]:
    """A stage and all that it depends on, in running order."""
    if stage not in STAGES:
        raise ValueError(f"through must be one of {STAGES}")
    wanted = {stage}.union(*(stages_through(earlier, cfg) for earlier in recipe(stage, cfg).stages))
    return [s for s in STAGES if s in wanted]


def _setting(cfg: ForecastConfig, name: str) -> object:
    """Lists of names and the horizons mean the same in any order."""
    value = getattr(cfg, name)
    return sorted(value.items()) if isinstance(value, dict) else sorted(set(value)) if isinstance(value, tuple) else value


def stage_fingerprints(
    inputs: ForecastInputs, cfg: ForecastConfig, stages: Iterable[str], pattern: DataFrame | None = None
) -> dict[str, str]:
    """The fingerprint of each of ``stages``, given in running order. A ``pattern`` that replaces the fitted one counts by
    its rows. The choice of peril groups is no part of it, since a group's rows are the same in any run."""
    found = {} if pattern is None else {"pattern": rows_version(pattern)}
    recipes = {stage: recipe(stage, cfg) for stage in stages if stage not in found}
    tables = sorted({name for r in recipes.values() for name in r.tables})
    if missing := [name for name in tables if getattr(inputs, name) is None]:
        raise ValueError(f"the stages {list(recipes)} need the input tables {missing}")
    versions = {name: inputs.version(name) for name in tables}
    for stage, r in recipes.items():
        found[stage] = digest(
            stage, [versions[t] for t in r.tables], [_setting(cfg, s) for s in r.settings], [found[s] for s in r.stages]
        )
    return found
