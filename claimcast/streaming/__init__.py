"""Structured Streaming jobs that keep model aggregates current as rows arrive."""

from claimcast.streaming.incremental import (
    claims_by_lag_aggregate,
    premium_measures_aggregate,
    read_output,
    read_stream,
    stream_claims_by_lag,
    stream_monthly_premium_measures,
    stream_policies_in_force,
)

__all__ = [
    "claims_by_lag_aggregate",
    "premium_measures_aggregate",
    "read_output",
    "read_stream",
    "stream_claims_by_lag",
    "stream_monthly_premium_measures",
    "stream_policies_in_force",
]
