"""The semantic layer: derived encounter columns and the 27-column analysis view.

``encounter_base`` derives everything that needs only the encounter row, in a
single projection with no shuffle. ``encounter_analysis`` adds the three
dimensions with left joins that never drop or repeat an encounter. Reports that
need no dimension run on ``encounter_base`` alone, since Catalyst cannot remove
an unused left join by itself.

Join strategy: no dimension carries a broadcast hint, since nothing bounds how
many payers, patients or organizations a delivery holds. Adaptive execution
measures each side at run time and broadcasts it only below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; a larger side runs as a
sort-merge join whose skewed partitions (the one very busy hospital, NULL keys)
it splits at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import uuid_key
from carepulse.functions.money import ratio, responsibility
from carepulse.functions.timefn import age_years, calendar_year, duration_hours, month_start

UNMATCHED_ORGANIZATION = "Unmatched organization"
UNMATCHED_PAYER = "No matched payer"
UNKNOWN_CLASS = "Unknown"

BASE_COLUMNS = [
    "encounter_id",
    "start_time",
    "stop_time",
    "encounter_month",
    "encounter_year",
    "encounter_class",
    "encounter_description",
    "patient_id",
    "organization_id",
    "payer_id",
    "base_encounter_cost",
    "total_claim_cost",
    "payer_coverage",
    "patient_responsibility",
    "payer_coverage_rate",
    "encounter_duration_hours",
]

ANALYSIS_COLUMNS = [
    "encounter_id",
    "start_time",
    "stop_time",
    "encounter_month",
    "encounter_year",
    "encounter_class",
    "encounter_description",
    "patient_id",
    "patient_gender",
    "patient_race",
    "patient_ethnicity",
    "patient_age_at_encounter",
    "organization_id",
    "organization_name",
    "organization_city",
    "organization_state",
    "payer_id",
    "payer_name",
    "base_encounter_cost",
    "total_claim_cost",
    "payer_coverage",
    "patient_responsibility",
    "payer_coverage_rate",
    "encounter_duration_hours",
    "patient_matched",
    "organization_matched",
    "payer_matched",
]

EXPORT_COLUMNS = ANALYSIS_COLUMNS[:24]


def derived_columns() -> dict[str, Column]:
    """What follows from an encounter's own times and amounts, by column name."""
    claim, coverage = F.col("total_claim_cost"), F.col("payer_coverage")
    start, stop = F.col("start_time"), F.col("stop_time")
    return {
        "encounter_month": month_start(start),
        "encounter_year": calendar_year(start),
        "patient_responsibility": responsibility(claim, coverage).cast("decimal(15,2)"),
        "payer_coverage_rate": ratio(coverage, claim).cast("decimal(31,17)"),
        "encounter_duration_hours": duration_hours(start, stop),
    }


def encounter_base(encounters: DataFrame) -> DataFrame:
    """One row per encounter row with month, year, responsibility, rate and duration."""
    derived = {name: column.alias(name) for name, column in derived_columns().items()}
    return encounters.select(
        uuid_key(F.col("id")).alias("encounter_id"),
        F.col("start_time"),
        F.col("stop_time"),
        derived["encounter_month"],
        derived["encounter_year"],
        F.col("encounter_class"),
        F.col("description").alias("encounter_description"),
        uuid_key(F.col("patient_id")).alias("patient_id"),
        uuid_key(F.col("organization_id")).alias("organization_id"),
        uuid_key(F.col("payer_id")).alias("payer_id"),
        F.col("base_encounter_cost"),
        F.col("total_claim_cost"),
        F.col("payer_coverage"),
        derived["patient_responsibility"],
        derived["payer_coverage_rate"],
        derived["encounter_duration_hours"],
    )


def dimension_lookup(
    dim: DataFrame, attrs: Sequence[Column | str], key_name: str, table: str
) -> DataFrame:
    """One row per normalized dimension id: ``key_name`` plus the attributes.

    A normalized id held by two rows would repeat encounters, so the key column
    raises an error for it; the check runs inside the same plan, over every
    dimension row, with no extra pass.
    """
    cols = [F.col(a) if isinstance(a, str) else a for a in attrs]
    keyed = dim.select(uuid_key(F.col("id")).alias("_key"), *cols)
    names = [c for c in keyed.columns if c != "_key"]
    grouped = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.first(n).alias(n) for n in names)
    )
    checked_key = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit(f"repeated {table} id after normalization: "), F.col("_key"))),
    ).otherwise(F.col("_key"))
    return grouped.select(checked_key.cast("string").alias(key_name), *names)


def patient_lookup(patients: DataFrame) -> DataFrame:
    return dimension_lookup(
        patients,
        [
            F.col("gender").alias("patient_gender"),
            F.col("race").alias("patient_race"),
            F.col("ethnicity").alias("patient_ethnicity"),
            F.col("birthdate").alias("_birthdate"),
        ],
        "_patient_key",
        "patients",
    )


def organization_lookup(organizations: DataFrame) -> DataFrame:
    return dimension_lookup(
        organizations,
        [
            F.col("name").alias("_organization_name"),
            F.col("city").alias("organization_city"),
            F.col("state").alias("organization_state"),
        ],
        "_organization_key",
        "organizations",
    )


def payer_lookup(payers: DataFrame) -> DataFrame:
    """Payer names by key; the join strategy is left to the measured size."""
    return dimension_lookup(payers, [F.col("name").alias("_payer_name")], "_payer_key", "payers")


def with_patient(base: DataFrame, patients: DataFrame) -> DataFrame:
    lk = patient_lookup(patients)
    return base.join(lk, base["patient_id"] == lk["_patient_key"], "left")


def with_organization(base: DataFrame, organizations: DataFrame) -> DataFrame:
    lk = organization_lookup(organizations)
    return base.join(lk, base["organization_id"] == lk["_organization_key"], "left").withColumn(
        "organization_name", F.coalesce(F.col("_organization_name"), F.lit(UNMATCHED_ORGANIZATION))
    )


def with_payer(base: DataFrame, payers: DataFrame) -> DataFrame:
    lk = payer_lookup(payers)
    return base.join(lk, base["payer_id"] == lk["_payer_key"], "left").withColumn(
        "payer_name", F.coalesce(F.col("_payer_name"), F.lit(UNMATCHED_PAYER))
    )


def encounter_analysis(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """The 27-column analysis view: one row per encounter row, never dropped or repeated."""
    base = encounter_base(encounters)
    joined = with_payer(with_organization(with_patient(base, patients), organizations), payers)
    derived = {
        "patient_age_at_encounter": age_years(F.col("_birthdate"), F.col("start_time")),
        "patient_matched": F.col("_patient_key").isNotNull(),
        "organization_matched": F.col("_organization_key").isNotNull(),
        "payer_matched": F.col("_payer_key").isNotNull(),
    }
    return joined.select(
        *(derived[c].alias(c) if c in derived else F.col(c) for c in ANALYSIS_COLUMNS)
    )


def class_label(col: Column) -> Column:
    """Encounter class as stored, NULL merged with the literal 'Unknown'."""
    return F.coalesce(col, F.lit(UNKNOWN_CLASS))
