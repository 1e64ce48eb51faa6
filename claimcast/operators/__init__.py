"""Filters, projections, joins, aggregations and windows of the model, each a
``DataFrame → DataFrame`` function over Spark built-ins."""

from claimcast.operators import claims, development, exposure, frequency, grid

__all__ = ["claims", "development", "exposure", "frequency", "grid"]
