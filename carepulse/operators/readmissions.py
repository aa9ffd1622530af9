"""Inpatient stays followed by another admission of the same patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid

WINDOW_DAYS = 30


def inpatient_readmissions(encounters: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per inpatient stay: the patient's next admission at or after its stop, and whether it came in time.

    Repeated rows are kept, and neither copies nor other versions of the same
    encounter count as its readmission. Going back in time over a patient's
    admissions and discharges, every admission learns the next one of another
    encounter, and every discharge the last admission passed. One of the two
    belongs to another encounter and is the answer. Copies are merged before,
    so a patient's group holds only distinct stays.
    """
    inpatient = F.lower(F.trim("encounter_class")) == "inpatient"
    stays = encounters.where(inpatient & (F.col("stop_time") >= F.col("start_time"))).select(
        normalize_uuid(F.col("id")).alias("encounter_id"), normalize_uuid(F.col("patient_id")).alias("patient_id"),
        "start_time", "stop_time").where("encounter_id IS NOT NULL AND patient_id IS NOT NULL")
    admissions = stays.select("patient_id", F.col("start_time").alias("time"), "encounter_id", F.lit(True).alias("admission"))
    discharges = stays.select("patient_id", F.col("stop_time").alias("time"), "encounter_id", F.lit(False).alias("admission"))
    events = admissions.unionByName(discharges).distinct()

    # Latest first; at the same moment admissions are passed before discharges, which they may follow.
    back = Window.partitionBy("patient_id").orderBy(F.desc("time"), F.desc("admission"), F.desc("encounter_id"))
    passed = back.rowsBetween(Window.unboundedPreceding, -1)
    admission = F.when(F.col("admission"), F.struct("encounter_id", "time"))
    later = events.withColumn("next", F.last(admission, True).over(passed))
    another = F.when(F.col("admission") & (F.col("next.encounter_id") != F.col("encounter_id")), F.col("next.time"))
    # The next admission of another encounter changes only where the encounter does.
    later = later.withColumn("other", F.last(another, True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    following = later.where("NOT admission").select(
        "patient_id", "encounter_id", F.col("time").alias("stop_time"),
        F.when(F.col("next.encounter_id") != F.col("encounter_id"), F.col("next.time")).otherwise(F.col("other")).alias("next_admission_time"))
    days = (F.unix_micros("next_admission_time") - F.unix_micros("stop_time")) / F.lit(86_400_000_000.0)
    return stays.join(following, ["patient_id", "encounter_id", "stop_time"]).select(
        "encounter_id", "patient_id", "start_time", "stop_time", "next_admission_time", days.alias("days_to_readmission"),
        F.coalesce(days <= window_days, F.lit(False)).alias("readmitted"))
