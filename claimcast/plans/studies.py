"""Studies behind the forecast's assumptions: whether frequency is flat over the year, which policies drive it, and
what a claim costs.

Claims and ledger rows are summed before they meet, by month or by policy, so a suspense policy that holds a third of
the ledger is one row to every join here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast import schemas
from claimcast.config import ForecastConfig
from claimcast.functions import ratio
from claimcast.operators import claims as C
from claimcast.operators import exposure as X
from claimcast.operators.frequency import for_every_group
from claimcast.plans.forecast import non_cat
from claimcast.session import materialize, new_workspace
from claimcast.sources.tables import ForecastInputs

SEGMENT = ("state", "product", "tenure_years")
DEFAULT_PREMIUM_MEASURE = "earned_prem_x_ebsl_x_policy_fees"


def accident_month_frequency(claims: DataFrame, ultimates: DataFrame, exposure: DataFrame) -> DataFrame:
    """Ultimate claims per unit of earned exposure, for every peril group of the classified ``claims`` and exposure month.

    Recent accident months take their ultimate, which may be NULL. Older ones are fully reported and take their claims, so a
    month without claims has frequency 0. NULL where the exposure is NULL or zero.
    """
    keys = ["peril_group", "accident_month"]
    reported = non_cat(claims).groupBy(*keys).agg(F.sum("claim_count").alias("reported"))
    developed = ultimates.select(*keys, "ultimate_claim_count", F.lit(True).alias("developed"))
    months = for_every_group(exposure.withColumnRenamed("accounting_month", "accident_month"), claims)
    rows = months.join(reported, keys, "left").join(developed, keys, "left")
    count = F.when(F.col("developed"), F.col("ultimate_claim_count")).otherwise(F.coalesce("reported", F.lit(0.0)))
    return rows.select(*keys, count.alias("claim_count"), "earned_exposure", ratio(count, "earned_exposure").alias("frequency"))


def seasonality(frequencies: DataFrame) -> DataFrame:
    """Per peril group and calendar month: in how many years it has a frequency, their mean, lowest and highest, and the
    mean as a multiple of the mean of all the group's months (NULL if that is 0). The forecast assumes a multiple of 1."""
    rows = frequencies.where("frequency is not null").withColumn(
        "overall", F.avg("frequency").over(Window.partitionBy("peril_group"))
    )
    return rows.groupBy("peril_group", F.month("accident_month").alias("calendar_month")).agg(
        F.count("*").alias("years"),
        F.avg("frequency").alias("mean_frequency"),
        F.min("frequency").alias("lowest_frequency"),
        F.max("frequency").alias("highest_frequency"),
        ratio(F.avg("frequency"), F.max("overall")).alias("seasonal_index"),
    )


def policy_segments(ledger: DataFrame, policies: DataFrame, policy_groups: DataFrame) -> DataFrame:
    """Earned exposure per policy and segment. Tenure is the calendar years from the policy group's first term to this
    one; NULL where the policy or its group is unknown."""
    earned = ledger.groupBy("policy_id", "state", "product").agg(F.sum("earned_exposure").alias("earned_exposure"))
    terms = X.join_policy_inception(earned, policies, policy_groups, ("effective_date",))
    tenure = F.year("effective_date") - F.year("date_first_effective")
    return terms.select("policy_id", "state", "product", tenure.alias("tenure_years"), "earned_exposure")


def frequency_by_segment(claims: DataFrame, segments: DataFrame) -> DataFrame:
    """Claims, earned exposure and their ratio per peril group and segment. Both inputs are read twice, so pass them summed.

    A claim takes its policy's segment. Claims without a policy, or whose policy has no segment or several, make one more row
    per group, with NULL segment and exposure; so a group's rows add up to all its claims.
    """
    segment = F.struct(*SEGMENT)
    homes = segments.groupBy("policy_id").agg(
        F.min(segment).alias("segment"), F.max(segment).alias("other")
    ).where("segment = other")
    placed = claims.join(homes, "policy_id", "left").select("peril_group", "segment", "claim_count")
    exposure = segments.groupBy(segment.alias("segment")).agg(F.sum("earned_exposure").alias("earned_exposure"))
    rows = for_every_group(exposure, claims).unionByName(placed, allowMissingColumns=True)
    totals = rows.groupBy("peril_group", "segment").agg(
        F.coalesce(F.sum("claim_count"), F.lit(0.0)).alias("claim_count"),
        F.max("earned_exposure").cast(schemas.AMOUNT_SUM).alias("earned_exposure"),
    )
    return totals.select(
        "peril_group", "segment.*", "claim_count", "earned_exposure", ratio("claim_count", "earned_exposure").alias("frequency")
    )


def claim_frequency_by_policy_segment(inputs: ForecastInputs, cfg: ForecastConfig) -> DataFrame:
    """``frequency_by_segment`` of the valuation snapshot's non-catastrophe claims, from one scan each of claims and ledger."""
    folder = new_workspace(inputs.claims.sparkSession, "segments")
    claims = C.exclude_catastrophes(C.classified_claims(inputs.claims, inputs.cat_overrides, inputs.peril_map, cfg))
    claims = claims.groupBy("peril_group", "policy_id").agg(F.sum("claim_count").alias("claim_count"))
    ledger = X.filter_premium_ledger(inputs.premiums, cfg.premium_date, cfg.excluded_carriers)
    segments = policy_segments(ledger, inputs.policies, inputs.policy_groups)
    return frequency_by_segment(materialize(claims, f"{folder}/claims"), materialize(segments, f"{folder}/policies"))


def severity_from_loss_ratios(
    ultimates: DataFrame, premiums: DataFrame, loss_ratios: DataFrame, measure: str = DEFAULT_PREMIUM_MEASURE
) -> DataFrame:
    """Ultimate loss and average cost per claim for every row of ``ultimates``.

    The loss is the given ratio times the whole book's ``measure`` in the monthly ``premiums``, and severity is that loss
    per ultimate claim. Either is NULL where an operand is, severity also where there is no claim. Ratios for other groups
    or months are ignored; two for the same group and month raise ValueError, since neither can be preferred.
    """
    if measure not in X.MEASURE_NAMES:
        raise ValueError(f"measure must be one of {X.MEASURE_NAMES}")
    keys = ["peril_group", "accident_month"]
    ratios = loss_ratios.select(*keys, "loss_ratio").dropna(subset=keys)
    if twice := ratios.groupBy(*keys).count().where("count > 1").orderBy(*keys).first():
        raise ValueError(f"{twice['count']} loss ratios are given for {twice.peril_group!r} in {twice.accident_month}")
    earned = premiums.select(F.col("accounting_month").alias("accident_month"), F.col(measure).alias("earned_premium"))
    rows = ultimates.select(*keys, "ultimate_claim_count").join(earned, "accident_month", "left").join(ratios, keys, "left")
    loss = F.col("loss_ratio") * F.col("earned_premium").cast("double")
    return rows.select(
        *keys,
        "ultimate_claim_count",
        "earned_premium",
        "loss_ratio",
        loss.alias("ultimate_loss"),
        ratio(loss, "ultimate_claim_count").alias("severity"),
    )


def project_severity(
    inputs: ForecastInputs, cfg: ForecastConfig, ultimates: DataFrame, loss_ratios: DataFrame, measure: str = DEFAULT_PREMIUM_MEASURE
) -> DataFrame:
    """``severity_from_loss_ratios`` with the premiums of the run's ledger snapshot. Only ``measure`` is read and summed."""
    ledger = X.filter_premium_ledger(inputs.premiums, cfg.premium_date, cfg.excluded_carriers)
    premiums = X.monthly_premium_measures(X.join_expense_loads(ledger, inputs.expense_loads))
    return severity_from_loss_ratios(ultimates, premiums, loss_ratios, measure)
