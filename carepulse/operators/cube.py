"""Encounter figures for every combination of dashboard dimensions, subtotals included."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.money import REPORT_MONEY
from carepulse.operators.model import class_label, encounter_base, with_organization, with_payer

DIMENSIONS = ["encounter_year", "encounter_class", "payer_name", "organization_state"]


def _patients_by_cell(rows: DataFrame) -> DataFrame:
    """``cell`` and the distinct patients in it, for the cells of every subset of the dimensions.

    A patient's cells are brought together once and counted there, so that no
    copy of an encounter per subset is ever shuffled.
    """
    cells = rows.where("patient_id IS NOT NULL").select("patient_id", *DIMENSIONS).distinct().groupBy("patient_id").agg(
        F.collect_list(F.struct(*(_part(d).alias(d) for d in DIMENSIONS))).alias("cells"))
    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]

    def of(subset: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("cells", lambda c: F.concat(F.lit(",".join(subset)), *(c[d] for d in subset))))

    return cells.select(F.explode(F.concat(*map(of, subsets))).alias("cell")).groupBy("cell").agg(F.count("*").alias("patients"))


def _part(dimension: str) -> Column:
    """A dimension's value as text that can't be taken for another when joined with more."""
    text = F.col(dimension).cast("string")
    return F.coalesce(F.concat(F.lit("/"), F.length(text), F.lit(":"), text), F.lit("/-"))


def encounter_cube(encounters: DataFrame, organizations: DataFrame, payers: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of their values present.

    ``grouped_by`` names the subset, since a NULL year or state is a value like
    any other inside it. Rows are added up by all dimensions first, so the
    sixteen copies that the cube makes are of these sums and not of the
    encounters; distinct patients are counted on their own. One row of zeros,
    seen in the grand total alone, keeps that for an empty table.
    """
    base = encounter_base(encounters).withColumn("encounter_class", class_label(F.col("encounter_class")))
    rows = with_payer(with_organization(base, organizations), payers)
    sums = rows.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("rows"), F.sum("total_claim_cost").alias("claims"), F.sum("patient_responsibility").alias("responsibility"))
    zeros = encounters.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("rows"))
    inside = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    parts = [F.when(F.grouping(d) == 0, _part(d)) for d in DIMENSIONS]
    return sums.unionByName(zeros, allowMissingColumns=True).cube(*DIMENSIONS).agg(
        F.concat_ws(",", *inside).alias("grouped_by"),
        F.concat_ws("", F.concat_ws(",", *inside), *parts).alias("cell"),
        F.sum("rows").alias("encounter_count"),
        F.sum("claims").cast(REPORT_MONEY).alias("total_claim_cost"),
        F.sum("responsibility").cast(REPORT_MONEY).alias("total_patient_responsibility"),
    ).where("encounter_count > 0 OR grouped_by = ''").join(_patients_by_cell(rows), "cell", "left").select(
        "grouped_by", *DIMENSIONS, "encounter_count", F.coalesce("patients", F.lit(0)).cast("bigint").alias("distinct_patient_count"),
        "total_claim_cost", "total_patient_responsibility")
