"""KPI reports over the encounter view.

Each report reads only what it needs: volume, cost and class reports run on
``encounter_base`` with no join; payer reports join only payers, facility
reports only organizations. Aggregations combine map-side before the shuffle,
so a hot facility or month costs no more than any other. Windows run only on
already-aggregated rows, never on the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.keys import packed_key
from carepulse.functions.money import count_percent, mean, money, percent, responsibility
from carepulse.functions.quantiles import exact_quantiles, quantile_column
from carepulse.operators.model import (
    class_label,
    encounter_base,
    with_organization,
    with_patient,
    with_payer,
)
from carepulse.functions.timefn import age_years

ORG_GROUP = ["organization_name", "organization_city", "organization_state"]


def _claim_sum(df_claim: Column | None = None) -> Column:
    return F.sum(F.col("total_claim_cost") if df_claim is None else df_claim)


def _claimed_responsibility() -> Column:
    """Claim minus coverage over rows that have a claim."""
    claim = F.col("total_claim_cost")
    return F.sum(F.when(claim.isNotNull(), responsibility(claim, F.col("payer_coverage"))))


def _distinct_patients() -> Column:
    return F.count_distinct(packed_key(F.col("patient_id")))


def _change_from_previous(count_col: str, order_col: str) -> Column:
    w = Window.orderBy(F.col(order_col).asc_nulls_last())
    return F.col(count_col) - F.lag(count_col).over(w)


def monthly_volume(base: DataFrame) -> DataFrame:
    """Encounters and distinct patients per start month, with the change from
    the previous month that has data; the NULL-start group comes last."""
    grouped = base.groupBy("encounter_month").agg(
        F.count(F.lit(1)).alias("encounter_count"), _distinct_patients().alias("distinct_patient_count")
    )
    return grouped.select(
        "encounter_month",
        "encounter_count",
        "distinct_patient_count",
        _change_from_previous("encounter_count", "encounter_month").alias(
            "encounter_change_from_prior_month"
        ),
    ).orderBy(F.col("encounter_month").asc_nulls_last())


def monthly_volume_window(base: DataFrame, window_start, window_end) -> DataFrame:
    """``monthly_volume`` limited to starts in [window_start, window_end)."""
    start = F.col("start_time")
    filtered = base.where(
        (start >= F.lit(window_start).cast("date").cast("timestamp"))
        & (start < F.lit(window_end).cast("date").cast("timestamp"))
    )
    return monthly_volume(filtered)


def yearly_volume(base: DataFrame) -> DataFrame:
    grouped = base.groupBy("encounter_year").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        money(_claim_sum()).alias("total_claim_cost"),
    )
    return grouped.select(
        "encounter_year",
        "encounter_count",
        "distinct_patient_count",
        "total_claim_cost",
        _change_from_previous("encounter_count", "encounter_year").alias(
            "encounter_change_from_prior_year"
        ),
    ).orderBy(F.col("encounter_year").asc_nulls_last())


def claim_cost_profile(base: DataFrame) -> DataFrame:
    """Exactly one row: count, total, mean, exact median and responsibility."""
    claim = F.col("total_claim_cost")
    median = exact_quantiles(base, [], "total_claim_cost", [0.5]).select(quantile_column(0.5))
    return base.agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum(claim).alias("_total"),
        F.count(claim).alias("_claims"),
        _claimed_responsibility().alias("_resp"),
    ).select(
        "encounter_count",
        money(F.col("_total")).alias("total_claim_cost"),
        mean(F.col("_total"), F.col("_claims")).alias("average_claim_cost_per_encounter"),
        money(median.scalar()).alias("median_claim_cost_per_encounter"),
        money(F.col("_resp")).alias("total_patient_responsibility"),
    )


def class_cost_profile(base: DataFrame) -> DataFrame:
    claim = F.col("total_claim_cost")
    labeled = base.withColumn("encounter_class", class_label(F.col("encounter_class")))
    grouped = labeled.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count(claim).alias("claim_count"),
        F.sum(claim).alias("_total"),
        _claimed_responsibility().alias("_resp"),
    )
    medians = exact_quantiles(labeled, ["encounter_class"], "total_claim_cost", [0.5])
    return (
        grouped.join(medians, "encounter_class", "left")
        .select(
            "encounter_class",
            "encounter_count",
            "claim_count",
            money(F.col("_total")).alias("total_claim_cost"),
            mean(F.col("_total"), F.col("claim_count")).alias("average_claim_cost"),
            money(F.col(quantile_column(0.5))).alias("median_claim_cost"),
            money(F.col("_resp")).alias("total_patient_responsibility"),
        )
        .orderBy(F.desc("encounter_count"), "encounter_class")
    )


def payer_coverage(base: DataFrame, payers: DataFrame) -> DataFrame:
    """Claim-weighted coverage per payer name: a ratio of sums."""
    grouped = with_payer(base, payers).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("_claim"),
        F.sum("payer_coverage").alias("_coverage"),
    )
    return grouped.select(
        "payer_name",
        "encounter_count",
        money(F.col("_claim")).alias("total_claim_cost"),
        money(F.col("_coverage")).alias("total_payer_coverage"),
        percent(F.col("_coverage"), F.col("_claim")).alias("payer_coverage_percent"),
    ).orderBy(F.desc_nulls_first("total_claim_cost"), "payer_name")


def payer_responsibility(base: DataFrame, payers: DataFrame) -> DataFrame:
    grouped = with_payer(base, payers).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count("total_claim_cost").alias("responsibility_count"),
        _claimed_responsibility().alias("_resp"),
    )
    return grouped.select(
        "payer_name",
        "encounter_count",
        "responsibility_count",
        money(F.col("_resp")).alias("total_patient_responsibility"),
        mean(F.col("_resp"), F.col("responsibility_count")).alias("average_patient_responsibility"),
    ).orderBy(F.desc_nulls_first("total_patient_responsibility"), "payer_name")


def encounter_class_mix(base: DataFrame) -> DataFrame:
    grouped = base.groupBy(class_label(F.col("encounter_class")).alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("encounter_count")
    )
    total = F.sum("encounter_count").over(Window.partitionBy())
    return grouped.select(
        "encounter_class",
        "encounter_count",
        count_percent(F.col("encounter_count"), total).alias("encounter_percent"),
    ).orderBy(F.desc("encounter_count"), "encounter_class")


def _organization_groups(base: DataFrame, organizations: DataFrame, extra: list[str]) -> DataFrame:
    return with_organization(base, organizations).groupBy(*ORG_GROUP, *extra)


def organization_ranking(base: DataFrame, organizations: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` busiest facility groups with their dense rank.

    The top rows by count are taken first (a distributed top-k); every group
    with a higher count is among them, so the dense rank computed over those
    rows equals the rank over all groups.
    """
    claim = F.col("total_claim_cost")
    grouped = _organization_groups(base, organizations, []).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        F.sum(claim).alias("_total"),
        F.count(claim).alias("_claims"),
    )
    order = [
        F.desc("encounter_count"),
        F.col("organization_name").asc(),
        F.col("organization_city").asc_nulls_last(),
        F.col("organization_state").asc_nulls_last(),
    ]
    top = grouped.orderBy(*order).limit(limit)
    rank = F.dense_rank().over(Window.orderBy(F.desc("encounter_count"))).cast("bigint")
    return top.select(
        rank.alias("encounter_rank"),
        *ORG_GROUP,
        "encounter_count",
        "distinct_patient_count",
        money(F.col("_total")).alias("total_claim_cost"),
        mean(F.col("_total"), F.col("_claims")).alias("average_claim_cost"),
    ).orderBy(
        "encounter_rank",
        F.col("organization_name").asc(),
        F.col("organization_city").asc_nulls_last(),
        F.col("organization_state").asc_nulls_last(),
    )


def organization_monthly_volume(base: DataFrame, organizations: DataFrame) -> DataFrame:
    grouped = _organization_groups(base, organizations, ["encounter_month"]).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        money(_claim_sum()).alias("total_claim_cost"),
    )
    return grouped.orderBy(
        *(F.col(c).asc_nulls_last() for c in [*ORG_GROUP, "encounter_month"])
    )


def demographic_mix(base: DataFrame, patients: DataFrame) -> DataFrame:
    keys = ["patient_gender", "patient_race", "patient_ethnicity"]
    grouped = with_patient(base, patients).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        money(_claim_sum()).alias("total_claim_cost"),
    )
    total = F.sum("encounter_count").over(Window.partitionBy())
    return grouped.select(
        *keys,
        "encounter_count",
        "distinct_patient_count",
        count_percent(F.col("encounter_count"), total).alias("encounter_percent"),
        "total_claim_cost",
    ).orderBy(F.desc("encounter_count"), *(F.col(k).asc_nulls_last() for k in keys))


AGE_BANDS = [f"{lo}-{lo + 9}" for lo in range(0, 90, 10)] + ["90+", "Invalid", "Unknown"]


def age_band(age: Column) -> Column:
    """Ten-year band of completed years; 'Invalid' below 0, 'Unknown' for NULL."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return (
        F.when(age.isNull(), F.lit("Unknown"))
        .when(age < 0, F.lit("Invalid"))
        .when(age >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )


def age_band_cost(base: DataFrame, patients: DataFrame) -> DataFrame:
    claim = F.col("total_claim_cost")
    aged = with_patient(base, patients).withColumn(
        "age_band", age_band(age_years(F.col("_birthdate"), F.col("start_time")))
    )
    grouped = aged.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        F.sum(claim).alias("_total"),
        F.count(claim).alias("_claims"),
    )
    band_order = F.array_position(F.array(*(F.lit(b) for b in AGE_BANDS)), F.col("age_band"))
    return grouped.select(
        "age_band",
        "encounter_count",
        "distinct_patient_count",
        money(F.col("_total")).alias("total_claim_cost"),
        mean(F.col("_total"), F.col("_claims")).alias("average_claim_cost"),
    ).orderBy(band_order)


def cost_per_patient(base: DataFrame, by_year: bool = False) -> DataFrame:
    keys = ["encounter_year"] if by_year else []
    aggs = [
        F.count(F.lit(1)).alias("encounter_count"),
        _distinct_patients().alias("distinct_patient_count"),
        F.sum("total_claim_cost").alias("_total"),
    ]
    grouped = base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)
    out = grouped.select(
        *keys,
        "encounter_count",
        "distinct_patient_count",
        money(F.col("_total")).alias("total_claim_cost"),
        mean(F.col("_total"), F.col("distinct_patient_count")).alias("claim_cost_per_patient"),
        mean(F.col("encounter_count").cast("decimal(20,0)"), F.col("distinct_patient_count")).alias(
            "encounters_per_patient"
        ),
    )
    return out.orderBy(F.col("encounter_year").asc_nulls_last()) if by_year else out


def payer_mix_by_month(base: DataFrame, payers: DataFrame) -> DataFrame:
    grouped = with_payer(base, payers).groupBy("encounter_month", "payer_name").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("_claim"),
        F.sum("payer_coverage").alias("_coverage"),
    )
    month_total = F.sum("encounter_count").over(Window.partitionBy("encounter_month"))
    return grouped.select(
        "encounter_month",
        "payer_name",
        "encounter_count",
        count_percent(F.col("encounter_count"), month_total).alias("encounter_share_percent"),
        money(F.col("_claim")).alias("total_claim_cost"),
        money(F.col("_coverage")).alias("total_payer_coverage"),
        percent(F.col("_coverage"), F.col("_claim")).alias("payer_coverage_percent"),
    ).orderBy(F.col("encounter_month").asc_nulls_last(), "payer_name")


def base_of(encounters: DataFrame) -> DataFrame:
    return encounter_base(encounters)
