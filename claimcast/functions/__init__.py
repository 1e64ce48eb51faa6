"""Column expressions the model is built from.

Each function returns a ``Column`` made only of Spark built-ins, so every
stage stays inside whole-stage code generation and no Python runs per row.
"""

from claimcast.functions.columns import (
    biased_round,
    date_lit,
    emergence_horizon,
    month_diff,
    month_start,
    normalize_claim_number,
    prior_month_end,
    ratio,
    round_half_even,
    shift_months,
)

__all__ = [
    "biased_round",
    "date_lit",
    "emergence_horizon",
    "month_diff",
    "month_start",
    "normalize_claim_number",
    "prior_month_end",
    "ratio",
    "round_half_even",
    "shift_months",
]
