"""What was done in an encounter, set against what was claimed for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid
from carepulse.functions.money import REPORT_MONEY

# The cost column of each kind of service.
SERVICE_COSTS = {"procedure": "base_cost", "medication": "total_cost", "immunization": "base_cost"}


def encounter_service_costs(encounters: DataFrame, services: dict[str, DataFrame]) -> DataFrame:
    """Per encounter row: count and cost of each kind of service, their sum, and the claim left unexplained.

    ``services`` maps each kind to its rows. All kinds are added up per
    encounter in one grouping before the join, so an encounter with very many
    services sends one row per task.
    """
    rows = reduce(DataFrame.unionByName, (
        df.select(normalize_uuid(F.col("encounter_id")).alias("_key"), F.lit(kind).alias("_kind"),
                  F.col(SERVICE_COSTS[kind]).alias("_cost"))
        for kind, df in services.items()))
    totals = []
    for kind in services:
        of_kind = F.col("_kind") == kind
        totals += [F.count_if(of_kind).alias(f"{kind}_count"), F.sum(F.when(of_kind, F.col("_cost"))).alias(f"{kind}_cost")]
    per_encounter = rows.where(F.col("_key").isNotNull()).groupBy("_key").agg(*totals)
    key = normalize_uuid(F.col("id"))
    joined = encounters.select(key.alias("_key"), F.coalesce(key, F.col("id")).alias("encounter_id"), "total_claim_cost").join(
        per_encounter, "_key", "left")
    columns = []
    for kind in services:
        columns += [F.coalesce(f"{kind}_count", F.lit(0)).cast("bigint").alias(f"{kind}_count"),
                    F.coalesce(f"{kind}_cost", F.lit(0)).cast(REPORT_MONEY).alias(f"{kind}_cost")]
    service_cost = reduce(lambda a, b: a + b, (F.col(f"{kind}_cost") for kind in services)).cast(REPORT_MONEY)
    return joined.select("encounter_id", "total_claim_cost", *columns).select(
        "*", service_cost.alias("service_cost"),
        (F.col("total_claim_cost") - service_cost).cast(REPORT_MONEY).alias("unexplained_cost"))
