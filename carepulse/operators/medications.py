"""Medications taken at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid
from carepulse.operators.sweeps import running_total


def _changes(courses: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and moment: how many more spans are open after it than before."""
    starts = courses.select(*keys, F.col("start_time").alias("time"), F.lit(1).alias("change"))
    stops = courses.where("stop_time IS NOT NULL").select(*keys, F.col("stop_time").alias("time"), F.lit(-1).alias("change"))
    return starts.unionByName(stops).groupBy(*keys, "time").agg(F.sum("change").alias("change"))


def patient_medication_overlap(medications: DataFrame) -> DataFrame:
    """Per patient: courses, the most distinct codes active at one moment, and the first such moment.

    A course runs from its start up to its stop, or on without one. Rows
    without a start, a code or a well-formed patient id, and those that stop
    no later than they start, are not courses. A sweep over the starts and stops
    of one code finds when a patient takes it at all, so its overlapping courses
    count once; a second sweep over these spans counts the codes.
    """
    courses = medications.select(normalize_uuid(F.col("patient_id")).alias("patient_id"), "code", "start_time", "stop_time").where(
        "patient_id IS NOT NULL AND code IS NOT NULL AND start_time IS NOT NULL AND (stop_time IS NULL OR stop_time > start_time)")
    open_courses = running_total(_changes(courses, ["patient_id", "code"]), ["patient_id", "code"], "time", "change")
    before = F.col("total") - F.col("change")
    taken = open_courses.select(
        "patient_id", "time", (F.col("total") > 0).cast("int").alias("now"), (before > 0).cast("int").alias("then"))
    codes = taken.where("now != then").groupBy("patient_id", "time").agg(F.sum(F.col("now") - F.col("then")).alias("change"))
    peaks = running_total(codes, ["patient_id"], "time", "change").groupBy("patient_id").agg(
        F.max(F.struct("total", (-F.unix_micros("time")).alias("back"))).alias("peak"))
    counts = courses.groupBy("patient_id").agg(F.count("*").alias("course_count"))
    return counts.join(peaks, "patient_id").select(
        "patient_id", "course_count", F.col("peak.total").alias("peak_medication_count"),
        F.timestamp_micros(-F.col("peak.back")).alias("peak_start_time"))
