"""Encounters for research, in which no patient stands out by their demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid

SMALLEST_GROUP = 11
HIDDEN = "*"
TRAITS = ["gender", "race", "ethnicity", "state", "birth_decade"]
# What is hidden, step by step, of patients whose group is still too small.
STEPS = [[], ["state"], ["state", "race", "ethnicity"]]


def generalized(groups: DataFrame, smallest: int) -> DataFrame:
    """Each combination of traits with the values it may be ``released`` under; those that stay too rare are left out.

    ``groups`` has one row per combination and its number of ``people``.
    """
    rows = groups.withColumn("released", F.lit(None).cast(groups.select(F.struct(*TRAITS)).schema[0].dataType))
    for hidden in STEPS:
        shown = [(F.lit(HIDDEN) if t in hidden else F.col(t)).alias(t) for t in TRAITS]
        # Groups released before are apart from those still open.
        alike = Window.partitionBy(F.col("released").isNull(), *(t for t in TRAITS if t not in hidden))
        enough = F.sum("people").over(alike) >= smallest
        rows = rows.withColumn("enough", enough).withColumn(
            "released", F.when(F.col("released").isNull() & F.col("enough"), F.struct(*shown)).otherwise(F.col("released")))
    return rows.where("released IS NOT NULL").select(*TRAITS, "released")


def released_patients(patients: DataFrame, encounters: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``patient_id``, a random ``patient_key`` and the traits to release, for patients with encounters.

    The keys are drawn anew whenever the result is computed, so write it down before using it.
    """
    seen = encounters.select(normalize_uuid(F.col("patient_id")).alias("patient_id")).distinct()
    people = patients.select(
        normalize_uuid(F.col("id")).alias("patient_id"), "gender", "race", "ethnicity", "state",
        (F.floor(F.year("birthdate") / 10) * 10).cast("int").alias("birth_decade")).join(seen, "patient_id", "left_semi")
    groups = generalized(people.groupBy(*TRAITS).agg(F.count("*").alias("people")), smallest)
    groups = groups.select(*(F.col(t).alias(f"_{t}") for t in TRAITS), "released")
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    return people.join(groups, same).select("patient_id", F.expr("uuid()").alias("patient_key"), "released.*")


def deidentified_encounters(encounters: DataFrame, released: DataFrame) -> DataFrame:
    """Every encounter row of the released patients, without ids, names and dates."""
    rows = encounters.select(
        normalize_uuid(F.col("patient_id")).alias("patient_id"), F.year("start_time").alias("encounter_year"),
        "encounter_class", "total_claim_cost", "payer_coverage")
    return rows.join(released, "patient_id").select(
        "patient_key", *TRAITS, "encounter_year", "encounter_class", "total_claim_cost", "payer_coverage")
