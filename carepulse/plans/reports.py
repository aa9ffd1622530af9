"""Batch jobs over one snapshot of the stored tables.

Every job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller writes or collects it. Jobs read only
the tables they need, so Catalyst prunes the rest of each scan.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import (
    approx, cube, deidentify, diagnoses, episodes, kpis, medications, model, population, profiles, quality, readmissions,
    reconcile, services, status,
)
from carepulse.session import work_dir
from carepulse.sources.tables import read_table, read_tables

# Parameters of the parameterized checks when none are given.
DEFAULT_AS_OF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_MAX_AGE_DAYS = 30
DEFAULT_MAX_DURATION_HOURS = Decimal("72")
DEFAULT_WINDOW_START = dt.date(2019, 1, 1)
DEFAULT_WINDOW_END = dt.date(2021, 1, 1)


def _encounters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "encounters")


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return model.encounter_base(_encounters(spark, folder))


# The semantic layer.


def encounter_base(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder)


def encounter_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return model.encounter_analysis(t.encounters, t.patients, t.organizations, t.payers)


def export_encounters(spark: SparkSession, folder: str) -> DataFrame:
    from carepulse.operators.export import export_frame

    return export_frame(encounter_analysis(spark, folder))


# KPI reports.


def kpi_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_volume(_base(spark, folder))


def kpi_monthly_volume_window(
    spark: SparkSession,
    folder: str,
    window_start: dt.date = DEFAULT_WINDOW_START,
    window_end: dt.date = DEFAULT_WINDOW_END,
) -> DataFrame:
    return kpis.monthly_volume_window(_base(spark, folder), window_start, window_end)


def kpi_yearly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.yearly_volume(_base(spark, folder))


def kpi_claim_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.claim_cost_profile(_base(spark, folder))


def kpi_class_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.class_cost_profile(_base(spark, folder))


def kpi_payer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payer_coverage(_base(spark, folder), read_table(spark, folder, "payers"))


def kpi_payer_responsibility(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payer_responsibility(_base(spark, folder), read_table(spark, folder, "payers"))


def kpi_encounter_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.encounter_class_mix(_base(spark, folder))


def kpi_organization_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.organization_ranking(_base(spark, folder), read_table(spark, folder, "organizations"))


def kpi_organization_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.organization_monthly_volume(
        _base(spark, folder), read_table(spark, folder, "organizations")
    )


def kpi_demographic_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.demographic_mix(_base(spark, folder), read_table(spark, folder, "patients"))


def kpi_age_band_cost(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.age_band_cost(_base(spark, folder), read_table(spark, folder, "patients"))


def cost_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cost_per_patient(_base(spark, folder))


def cost_per_patient_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cost_per_patient(_base(spark, folder), by_year=True)


def payer_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payer_mix_by_month(_base(spark, folder), read_table(spark, folder, "payers"))


# Quality checks.


def dq_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ids(_encounters(spark, folder))


def dq_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_keys(_encounters(spark, folder))


def dq_unmatched_patients(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_patients(_encounters(spark, folder), read_table(spark, folder, "patients"))


def dq_unmatched_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_organizations(
        _encounters(spark, folder), read_table(spark, folder, "organizations")
    )


def dq_unmatched_payers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_payers(_encounters(spark, folder), read_table(spark, folder, "payers"))


def dq_negative_costs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_costs(_encounters(spark, folder))


def dq_coverage_exceeds_claim(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coverage_exceeds_claim(_encounters(spark, folder))


def dq_stop_before_start(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stop_before_start(_encounters(spark, folder))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.quality_report(t.encounters, t.patients, t.organizations, t.payers)


def dq_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.trend_by_month(t.encounters, t.patients, t.organizations, t.payers)


def dq_validity_detail(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validity_detail(_encounters(spark, folder))


def encounter_duplicates_detail(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicates_detail(_encounters(spark, folder))


def orphan_encounters_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.orphan_detail(t.encounters, t.patients, t.organizations, t.payers)


def match_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reconcile.match_rate_summary(t.encounters, t.patients, t.organizations, t.payers)


def freshness_check(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    return quality.freshness(_encounters(spark, folder), as_of, max_age_days)


def duration_plausibility_check(
    spark: SparkSession, folder: str, max_duration_hours: Decimal = DEFAULT_MAX_DURATION_HOURS
) -> DataFrame:
    return quality.duration_plausibility(_encounters(spark, folder), max_duration_hours)


def dq_report_with_gaps(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
    max_duration_hours: Decimal = DEFAULT_MAX_DURATION_HOURS,
) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.report_with_gaps(
        t.encounters, t.patients, t.organizations, t.payers, as_of, max_age_days, max_duration_hours
    )


def table_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(read_tables(spark, folder))


# Status.


def status_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status.row_counts(read_tables(spark, folder))


def status_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return status.date_range(_encounters(spark, folder))


# Profiles and reconciliations.


def claim_cost_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.claim_cost_outlier_summary(_encounters(spark, folder))


def claim_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.claim_cost_outliers(
        _encounters(spark, folder), read_table(spark, folder, "organizations")
    )


def length_of_stay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.length_of_stay_profile(_encounters(spark, folder))


def patient_encounter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.patient_encounter_summary(
        read_table(spark, folder, "patients"), _encounters(spark, folder)
    )


def lifetime_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.lifetime_totals_reconciliation(
        read_table(spark, folder, "patients"), _encounters(spark, folder)
    )


def payer_counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.payer_counter_reconciliation(
        read_table(spark, folder, "payers"), _encounters(spark, folder)
    )


# Approximate reports.


def approx_monthly_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    return approx.monthly_distinct_patients(_encounters(spark, folder))


def approx_organization_patient_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx.organization_patient_reach(
        _encounters(spark, folder), read_table(spark, folder, "organizations")
    )


def approx_claim_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.claim_cost_quantiles(_encounters(spark, folder))


def approx_monthly_median_claim(spark: SparkSession, folder: str) -> DataFrame:
    return approx.monthly_median_claim(_encounters(spark, folder))


def approx_busiest_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.busiest_organizations(_encounters(spark, folder))


# Expected claim cost.


def expected_claim_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the expected-cost model on the tables and score every encounter row."""
    from carepulse.operators import costmodel

    t = read_tables(spark, folder)
    frame = costmodel.features(t.encounters, t.patients, t.payers)
    return costmodel.score(costmodel.fit(frame), frame)


def encounter_service_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Claim cost of every encounter against the procedures, medications and immunizations given in it."""
    given = {kind: read_table(spark, folder, f"{kind}s") for kind in services.SERVICE_COSTS}
    return services.encounter_service_costs(_encounters(spark, folder), given)


# Patients over time.


def inpatient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return readmissions.inpatient_readmissions(_encounters(spark, folder))


def patient_medication_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return medications.patient_medication_overlap(read_table(spark, folder, "medications"))


def diagnosis_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return diagnoses.diagnosis_cooccurrence(read_table(spark, folder, "claims"))


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.care_episodes(_encounters(spark, folder))


def population_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return population.population_utilization(read_table(spark, folder, "patients"), _encounters(spark, folder))


# Tables for other tools.


def encounter_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.encounter_cube(_encounters(spark, folder), read_table(spark, folder, "organizations"), read_table(spark, folder, "payers"))


def deidentified_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters for research; each patient's random key is written down before it is used."""
    path, encounters = work_dir(spark, "released_patients"), _encounters(spark, folder)
    deidentify.released_patients(read_table(spark, folder, "patients"), encounters).write.parquet(path)
    return deidentify.deidentified_encounters(encounters, spark.read.parquet(path))
