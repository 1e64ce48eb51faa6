"""Ready-made jobs for the home-insurance book: each takes a session and the
folder holding the extracts (``{root}/{table}.parquet``) and returns its result
as a DataFrame. Parameters are the book's settings in
``claimcast.jobs.settings``."""

from claimcast.jobs import claims, model, premiums, reports, reviews, settings, streams, studies

__all__ = ["claims", "model", "premiums", "reports", "reviews", "settings", "streams", "studies"]
