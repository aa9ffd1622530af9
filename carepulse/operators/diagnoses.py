"""Diagnoses that occur in the same patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid


def diagnosis_cooccurrence(claims: DataFrame) -> DataFrame:
    """Every pair of codes that a patient has both of, with patients and lift.

    Lift is the pair's patients over those expected if the codes were
    independent. Claims without a well-formed patient id, and null or empty
    codes, are left out. A patient's claims are first merged into one set of
    codes, which the number of codes in use bounds however many claims there
    are. Pairs are then counted where they arise, without joining on a code.
    """
    codes = F.filter(F.array_distinct("diagnoses"), lambda code: code.isNotNull() & (code != ""))
    patients = claims.select(normalize_uuid(F.col("patient_id")).alias("patient_id"), F.explode(codes).alias("code")).where(
        "patient_id IS NOT NULL").groupBy("patient_id").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    single = patients.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    # Two steps keep a row as long as its patient's codes, not as their pairs.
    firsts = patients.select("codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = firsts.select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    counted = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("patient_count"))
    everyone = patients.agg(F.count("*").cast("double").alias("n")).scalar()
    return counted.join(single.select(F.col("code").alias("code_a"), F.col("n").alias("patient_count_a")), "code_a").join(
        single.select(F.col("code").alias("code_b"), F.col("n").alias("patient_count_b")), "code_b").select(
        "code_a", "code_b", "patient_count", "patient_count_a", "patient_count_b",
        (F.col("patient_count") * everyone / (F.col("patient_count_a").cast("double") * F.col("patient_count_b"))).alias("lift"))
