"""Episodes of care: a patient's encounters between two quiet periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid, uuid_key
from carepulse.functions.money import REPORT_MONEY

QUIET_DAYS = 30


def care_episodes(encounters: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per patient and episode: its bounds, encounters, facilities and cost.

    An encounter opens an episode if it starts more than ``quiet_days`` of 24
    hours after the patient's one before. Rows without a start or a well-formed
    patient id belong to none. Each calendar year of a patient is searched for
    quiet periods on its own. The years' first and last starts then tell whether
    one lies between them, so a very busy patient is spread over tasks.
    """
    quiet = quiet_days * 86_400_000_000
    long_after = lambda time, earlier: F.unix_micros(time) - F.unix_micros(earlier) > quiet
    visits = encounters.select(
        normalize_uuid(F.col("patient_id")).alias("patient_id"), "start_time", uuid_key(F.col("organization_id")).alias("organization_id"),
        "total_claim_cost").where("patient_id IS NOT NULL AND start_time IS NOT NULL").groupBy(
        "patient_id", "start_time", "organization_id").agg(F.count("*").alias("rows"), F.sum("total_claim_cost").alias("cost"))

    year = Window.partitionBy("patient_id", "year").orderBy("start_time")
    after_pause = F.coalesce(long_after("start_time", F.lag("start_time").over(year)), F.lit(False)).cast("int")
    # The frame takes in all visits of the same moment.
    visits = visits.withColumn("year", F.year("start_time")).withColumn("pause", after_pause).withColumn(
        "pauses", F.sum("pause").over(year.rangeBetween(Window.unboundedPreceding, Window.currentRow)))

    years = Window.partitionBy("patient_id").orderBy("year")
    bounds = visits.groupBy("patient_id", "year").agg(
        F.min("start_time").alias("first"), F.max("start_time").alias("last"), F.max("pauses").alias("within"))
    opens = F.coalesce(long_after("first", F.lag("last").over(years)), F.lit(True)).cast("int")
    number = F.sum(F.col("opens") + F.col("within")).over(years) - F.col("within")
    first_episode = bounds.withColumn("opens", opens).select("patient_id", "year", number.alias("number"))
    return visits.join(first_episode, ["patient_id", "year"]).groupBy(
        "patient_id", (F.col("number") + F.col("pauses")).alias("episode_number")).agg(
        F.min("start_time").alias("first_start_time"), F.max("start_time").alias("last_start_time"),
        F.sum("rows").alias("encounter_count"), F.count_distinct("organization_id").alias("organization_count"),
        F.sum("cost").cast(REPORT_MONEY).alias("total_claim_cost"))
