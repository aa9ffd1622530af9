"""One-pass approximate reports for very large encounter tables.

Distinct patients use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
partial aggregates that merge map-side, so a hot month or facility is one
small sketch per task, never a gathered group. Heavy hitters are an exact
per-facility count (map-side combined) filtered against the grand total, read
as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import uuid_key
from carepulse.functions.money import mean
from carepulse.functions.timefn import month_start
from carepulse.operators.kpis import ORG_GROUP
from carepulse.operators.model import class_label, with_organization

# Relative standard deviation of the distinct-count sketches: well inside a 5%
# error bound, and exact for small counts (the sketch counts linearly there).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: a relative rank error of 1/10000.
QUANTILE_ACCURACY = 10000
QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)
HEAVY_HITTER_SHARE = "0.01"


def _approx_patients():
    return F.approx_count_distinct(uuid_key(F.col("patient_id")), DISTINCT_RSD).cast("double")


def monthly_distinct_patients(encounters: DataFrame) -> DataFrame:
    month = month_start(F.col("start_time")).alias("encounter_month")
    return (
        encounters.groupBy(month)
        .agg(F.count(F.lit(1)).alias("encounter_count"), _approx_patients().alias("approx_distinct_patients"))
        .orderBy(F.col("encounter_month").asc_nulls_last())
    )


def organization_patient_reach(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    keyed = encounters.select(
        uuid_key(F.col("organization_id")).alias("organization_id"), "patient_id"
    )
    return (
        with_organization(keyed, organizations)
        .groupBy(*ORG_GROUP)
        .agg(F.count(F.lit(1)).alias("encounter_count"), _approx_patients().alias("approx_distinct_patients"))
    )


def claim_cost_quantiles(encounters: DataFrame) -> DataFrame:
    """Per class and probability: exact claim count and an approximate quantile."""
    claims = encounters.where(F.col("total_claim_cost").isNotNull()).select(
        class_label(F.col("encounter_class")).alias("encounter_class"), "total_claim_cost"
    )
    probs = F.array(*(F.lit(p) for p in QUANTILE_PROBS))
    grouped = claims.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.percentile_approx("total_claim_cost", probs, QUANTILE_ACCURACY).alias("_values"),
    )
    return grouped.select(
        "encounter_class",
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("_values").alias("v"))).alias("_i", "_pv"),
        "claim_count",
    ).select(
        "encounter_class",
        F.col("_pv.p").cast("double").alias("p"),
        "claim_count",
        F.col("_pv.v").cast("decimal(14,2)").alias("approx_claim_cost"),
    )


def monthly_median_claim(encounters: DataFrame) -> DataFrame:
    claim = F.col("total_claim_cost")
    month = month_start(F.col("start_time")).alias("encounter_month")
    grouped = encounters.groupBy(month).agg(
        F.count(claim).alias("claim_count"),
        F.sum(claim).alias("_sum"),
        F.percentile_approx(claim, 0.5, QUANTILE_ACCURACY).alias("_median"),
    )
    return grouped.select(
        "encounter_month",
        "claim_count",
        mean(F.col("_sum"), F.col("claim_count")).alias("mean_claim_cost"),
        F.col("_median").cast("decimal(14,2)").alias("approx_median_claim_cost"),
    ).orderBy(F.col("encounter_month").asc_nulls_last())


def busiest_organizations(encounters: DataFrame) -> DataFrame:
    """Facility ids holding at least one percent of all keyed encounter rows."""
    keyed = encounters.select(uuid_key(F.col("organization_id")).alias("organization_id")).where(
        F.col("organization_id").isNotNull()
    )
    counts = keyed.groupBy("organization_id").agg(F.count(F.lit(1)).alias("approx_encounter_count"))
    total = counts.agg(F.sum("approx_encounter_count")).scalar()
    share = F.lit(HEAVY_HITTER_SHARE).cast("decimal(4,3)")
    return counts.where(F.col("approx_encounter_count") >= total * share)
