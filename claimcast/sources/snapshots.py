"""Claims history store: month-end claims snapshots kept by ``date_knowledge``.

Loading a snapshot replaces any earlier load of the same date and nothing
else, so a rerun of a monthly load is idempotent. Rows are stored exactly as
delivered: repeats are kept, nothing is trimmed or de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast import schemas
from claimcast.config import as_date
from claimcast.functions import date_lit


def load_claims_snapshot(claims: DataFrame, store: str, snapshot: dt.date | str) -> None:
    """Write the ``claims`` rows of one ``date_knowledge`` into the store,
    replacing that date's partition, also by nothing, and no other."""
    day = as_date(snapshot)
    rows = claims.where(F.col("date_knowledge") == date_lit(day)).select(
        [f.name for f in schemas.CLAIMS.fields if f.name != "date_knowledge"]
    )
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/date_knowledge={day.isoformat()}")


def read_claims_store(spark: SparkSession, store: str) -> DataFrame:
    """All loaded snapshots, in the declared claims schema."""
    try:
        raw = spark.read.schema(schemas.CLAIMS).parquet(store)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        raw = spark.createDataFrame([], schemas.CLAIMS)
    return raw.select([f.name for f in schemas.CLAIMS.fields])
