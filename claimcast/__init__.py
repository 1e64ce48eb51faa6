"""claimcast: a monthly claim-count forecast for a property insurance book,
built from Spark DataFrame operations.

From month-end snapshots of claims, premiums and policy movements it sets
catastrophe claims aside, fits reporting-lag patterns, develops recent accident
months to ultimate counts, spreads the unreported remainder over future months,
and adds new same-month claims from historical frequency and a policy plan,
giving low, mid and high forecasts for every peril group in one job.
"""

from claimcast.config import ForecastConfig
from claimcast.plans.forecast import ForecastRun, forecast_claim_counts, forecast_single_peril
from claimcast.sources.tables import ForecastInputs, load_inputs, read_table

__all__ = [
    "ForecastConfig",
    "ForecastInputs",
    "ForecastRun",
    "forecast_claim_counts",
    "forecast_single_peril",
    "load_inputs",
    "read_table",
]
