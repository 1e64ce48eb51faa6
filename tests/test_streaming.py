"""Streaming aggregates: any batch sizes, and a restart neither loses nor
double counts rows."""

import datetime as dt

from claimcast import schemas
from claimcast.config import ForecastConfig
from claimcast.operators import exposure as X
from claimcast.streaming import read_output, stream_policies_in_force

CFG = ForecastConfig(forecast_date="2027-01-07")


def movement(month, act, posted):
    return (month, 1, act, 0, 0, 0, posted)


def test_policies_in_force_stream_survives_restart(spark, scratch):
    src = f"{scratch}/landing"
    batches = [
        [movement(dt.date(2026, 1, 1), 5, dt.datetime(2026, 1, 3))],
        [movement(dt.date(2026, 3, 1), 2, dt.datetime(2026, 3, 3)), movement(dt.date(2027, 6, 1), 9, dt.datetime(2026, 3, 3))],
        [movement(dt.date(2026, 1, 1), 1, dt.datetime(2026, 9, 1))],  # posted long after its month
    ]
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.POLICY_MOVEMENTS).write.parquet(f"{src}/b{i}")
        # Each file arrives, the stream processes it and stops; the next run
        # restarts from the same checkpoint.
        q = stream_policies_in_force(spark, f"{src}/*", CFG, ck, out, max_files_per_trigger=1)
        q.awaitTermination()
    streamed = {r.target_month: r.pif for r in read_output(spark, out, "target_month date, pif bigint").collect()}
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.POLICY_MOVEMENTS)
    batch = {r.target_month: r.pif for r in X.policies_in_force(X.net_policy_movement(all_rows, CFG.forecast_month)).collect()}
    assert streamed == batch == {dt.date(2026, 1, 1): 6, dt.date(2026, 3, 1): 8}


def test_claims_by_lag_stream_matches_batch_across_restarts(spark, scratch):
    from claimcast.operators import claims as C
    from claimcast.operators import development as D
    from claimcast.streaming import stream_claims_by_lag

    cfg = ForecastConfig(forecast_date="2027-01-07", padded_sources=("tpa_feed",))
    v, other = dt.date(2026, 12, 31), dt.date(2026, 11, 30)

    def c(snapshot, number, source, peril, group, loss, notice, count):
        # Claim rows made up for the test.
        return (snapshot, number, source, None, peril, group, None, loss, notice, count, "made-up text")

    batches = [
        [c(v, "1000", "core", "water", "Water", dt.date(2026, 1, 5), dt.date(2026, 1, 9), 1.0),
         c(v, "001200", "tpa_feed", "wind", "Wind", dt.date(2026, 2, 5), dt.date(2026, 4, 1), 1.0)],
        [c(v, "1000", "core", "water", "Water", dt.date(2026, 1, 5), dt.date(2026, 1, 9), 1.0),
         c(other, "7", "core", "water", "Water", dt.date(2026, 1, 5), dt.date(2026, 3, 9), 9.0),
         c(v, "8", "core", "fire", "Fire", None, dt.date(2026, 3, 9), 0.5)],
        [c(v, "9", "core", "water", "Water", dt.date(2026, 3, 5), dt.date(2026, 1, 9), None)],
    ]
    overrides = spark.createDataFrame([(12, False, None)], schemas.CAT_OVERRIDES)
    src, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.CLAIMS).write.parquet(f"{src}/b{i}")
        stream_claims_by_lag(spark, f"{src}/*", overrides, cfg, ck, out, max_files_per_trigger=1).awaitTermination()
    streamed = read_output(spark, out, "peril_group string, lag_month int, claim_count double").collect()
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.CLAIMS)
    batch = D.claims_by_lag(
        C.prepare_claims(all_rows, overrides, None, cfg, strip="both", peril_source="native")
    ).collect()
    key = lambda r: (r.peril_group, -99 if r.lag_month is None else r.lag_month)
    assert sorted(map(tuple, streamed), key=str) == sorted(map(tuple, batch), key=str)
    got = {key(r): r.claim_count for r in streamed}
    assert got == {("Water", 0): 2.0, ("Wind", 2): 1.0, ("Fire", -99): 0.5, ("Water", -2): None}


def test_premium_measures_stream_matches_batch_across_restarts(spark, scratch):
    import decimal

    from claimcast.operators.exposure import filter_premium_ledger, join_expense_loads, monthly_premium_measures
    from claimcast.streaming import stream_monthly_premium_measures

    cfg = ForecastConfig(forecast_date="2027-01-07", excluded_carriers=("cr09",))
    d = decimal.Decimal

    def row(snapshot, month, carrier, base, exposure):
        # Ledger rows made up for the test.
        amounts = [d(base), d(base), d(3), d(3), d(1), d(1), d(1), d(0), d(2), d(2), d(exposure), d(exposure)]
        return (snapshot, month, 1, "S0", "HO3", carrier, *amounts)

    v = dt.date(2026, 12, 31)
    batches = [
        [row(v, dt.date(2026, 11, 1), "cr01", "10.5", "0.083333333"), row(v, dt.date(2026, 11, 1), "cr09", "99", "1")],
        [
            row(v, dt.date(2026, 12, 1), "cr01", "-4.25", "0.5"),
            row(dt.date(2026, 11, 30), dt.date(2026, 11, 1), "cr01", "7", "1"),
        ],
        [row(v, dt.date(2026, 11, 1), "cr01", "10.5", "0.083333333"), row(v, None, "cr01", "1", "1")],
    ]
    loads = spark.createDataFrame(
        [("S0", "HO3", "cr01", d("5.5"))], schemas.EXPENSE_LOADS
    )
    src, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.PREMIUMS).write.parquet(f"{src}/b{i}")
        stream_monthly_premium_measures(spark, f"{src}/*", loads, cfg, ck, out, max_files_per_trigger=1).awaitTermination()
    streamed = read_output(spark, out)
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.PREMIUMS)
    batch = monthly_premium_measures(
        join_expense_loads(filter_premium_ledger(all_rows, cfg.premium_date, cfg.excluded_carriers), loads)
    )
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    nov = streamed.where("accounting_month = date'2026-11-01'").first()
    assert nov.earned_exposure == d("0.166666666")
