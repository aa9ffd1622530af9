"""Cost and stay profiles: interquartile fences, outliers and length of stay.

Quartiles are exact and interpolated (``functions.quantiles``), computed with
shuffles and windows that spill rather than by gathering a group's values into
one task. The fences are a one-row aggregate read back as a scalar subquery, so
the outlier list joins nothing to the encounters: each row is compared with the
fences inside the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import uuid_key
from carepulse.functions.money import mean, money
from carepulse.functions.quantiles import exact_quantiles, quantile_column
from carepulse.functions.timefn import duration_hours_double
from carepulse.operators.model import with_organization

FENCE_FACTOR = "1.5"
STAY_CLASSES = ("emergency", "inpatient")


def _fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    spread = (q3 - q1) * F.lit(FENCE_FACTOR).cast("decimal(2,1)")
    return q1 - spread, q3 + spread


def claim_fences(encounters: DataFrame) -> DataFrame:
    """One row: claim count, sum, exact quartiles and the unrounded fences.

    Empty or all-NULL input gives one row with count 0 and NULL quartiles.
    """
    claims = encounters.select("total_claim_cost")
    quartiles = exact_quantiles(claims, [], "total_claim_cost", [0.25, 0.5, 0.75])
    q = {p: quartiles.select(quantile_column(p)).scalar() for p in (0.25, 0.5, 0.75)}
    totals = claims.agg(
        F.count("total_claim_cost").alias("claim_count"),
        F.sum("total_claim_cost").alias("claim_sum"),
    )
    lower, upper = _fences(q[0.25], q[0.75])
    return totals.select(
        "claim_count",
        "claim_sum",
        q[0.25].alias("q1"),
        q[0.5].alias("median"),
        q[0.75].alias("q3"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )


def claim_cost_outlier_summary(encounters: DataFrame) -> DataFrame:
    fences = claim_fences(encounters)
    lower = fences.select("lower_fence").scalar()
    upper = fences.select("upper_fence").scalar()
    claim = F.col("total_claim_cost")
    outliers = encounters.agg(
        F.count_if(claim < lower).alias("low_outlier_count"),
        F.count_if(claim > upper).alias("high_outlier_count"),
    )
    low = outliers.select("low_outlier_count").scalar()
    high = outliers.select("high_outlier_count").scalar()
    return fences.select(
        "claim_count",
        money(F.col("q1")).alias("q1_claim_cost"),
        money(F.col("median")).alias("median_claim_cost"),
        money(F.col("q3")).alias("q3_claim_cost"),
        mean(F.col("claim_sum"), F.col("claim_count")).alias("mean_claim_cost"),
        money(F.col("lower_fence")).alias("lower_fence"),
        money(F.col("upper_fence")).alias("upper_fence"),
        F.coalesce(low, F.lit(0)).cast("bigint").alias("low_outlier_count"),
        F.coalesce(high, F.lit(0)).cast("bigint").alias("high_outlier_count"),
    )


def claim_cost_outliers(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Encounter rows whose claim lies strictly outside the unrounded fences."""
    fences = claim_fences(encounters)
    lower = fences.select("lower_fence").scalar()
    upper = fences.select("upper_fence").scalar()
    claim = F.col("total_claim_cost")
    side = F.when(claim > upper, F.lit("high")).when(claim < lower, F.lit("low"))
    flagged = encounters.select(
        uuid_key(F.col("id")).alias("encounter_id"),
        "start_time",
        "encounter_class",
        claim.alias("total_claim_cost"),
        uuid_key(F.col("organization_id")).alias("organization_id"),
        side.alias("outlier_side"),
        F.when(claim > upper, claim - upper).otherwise(lower - claim).alias("_distance"),
    ).where(F.col("outlier_side").isNotNull())
    return with_organization(flagged, organizations).select(
        "encounter_id",
        "start_time",
        "encounter_class",
        "organization_name",
        "total_claim_cost",
        "outlier_side",
        money(F.col("_distance")).alias("distance_from_fence"),
    )


def minute_bucket(hours: Column) -> Column:
    """Quantile buckets one minute wide for durations in hours."""
    return F.floor(hours * F.lit(60.0))


def length_of_stay_profile(encounters: DataFrame) -> DataFrame:
    """Per stay class: IQR fences on hours, then mean, median and max of kept stays."""
    cls = F.lower(F.trim(F.col("encounter_class")))
    stays = encounters.where(
        cls.isin(*STAY_CLASSES) & F.col("start_time").isNotNull() & F.col("stop_time").isNotNull()
    ).select(
        cls.alias("encounter_class"),
        duration_hours_double(F.col("start_time"), F.col("stop_time")).alias("hours"),
    )
    quartiles = exact_quantiles(
        stays, ["encounter_class"], "hours", [0.25, 0.75], bucket=minute_bucket, exact_decimal=False
    )
    q1, q3 = F.col(quantile_column(0.25)), F.col(quantile_column(0.75))
    spread = (q3 - q1) * F.lit(1.5)
    bounds = quartiles.select(
        "encounter_class",
        (q1 - spread).alias("lower_bound_hours"),
        (q3 + spread).alias("upper_bound_hours"),
    )
    marked = stays.join(F.broadcast(bounds), "encounter_class").withColumn(
        "_outlier",
        (F.col("hours") < F.col("lower_bound_hours")) | (F.col("hours") > F.col("upper_bound_hours")),
    )
    counts = marked.groupBy("encounter_class", "lower_bound_hours", "upper_bound_hours").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(F.col("_outlier")).alias("outlier_count"),
        F.count_if(~F.col("_outlier")).alias("kept_count"),
        F.avg(F.when(~F.col("_outlier"), F.col("hours"))).alias("mean_hours"),
        F.max(F.when(~F.col("_outlier"), F.col("hours"))).alias("max_hours"),
    )
    kept = marked.where(~F.col("_outlier")).select("encounter_class", "hours")
    medians = exact_quantiles(
        kept, ["encounter_class"], "hours", [0.5], bucket=minute_bucket, exact_decimal=False
    ).select("encounter_class", F.col(quantile_column(0.5)).alias("median_hours"))
    return (
        counts.join(medians, "encounter_class", "left")
        .select(
            "encounter_class",
            "encounter_count",
            "outlier_count",
            "lower_bound_hours",
            "upper_bound_hours",
            "kept_count",
            "mean_hours",
            "median_hours",
            "max_hours",
        )
        .orderBy("encounter_class")
    )
