"""Data-quality checks over the raw tables.

Each check returns one ``(check_name, issue_count)`` row and never filters or
fails. The report counts the checks that need only the encounter row in one
pass. Keys are compared with a dimension as one count per distinct key, summed
where the encounters are read, so no encounter row is moved to be matched. The
uniqueness check is a grouped count by normalized id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import is_uuid, packed_key, uuid_key
from carepulse.functions.timefn import duration_hours, month_start
from carepulse import schemas

DUPLICATE_IDS = "Duplicate encounter IDs"
MISSING_KEYS = "Missing encounter date or patient ID"
UNMATCHED_PATIENTS = "Unmatched patient IDs"
UNMATCHED_ORGANIZATIONS = "Unmatched organization IDs"
UNMATCHED_PAYERS = "Unmatched payer IDs"
NEGATIVE_COSTS = "Negative cost values"
COVERAGE_EXCEEDS_CLAIM = "Payer coverage exceeds total claim cost"
STOP_BEFORE_START = "Encounter stop precedes start"
IMPLAUSIBLE_DURATION = "Implausible encounter duration"
DATA_FRESHNESS = "Data freshness"

ROW_CHECKS = [
    MISSING_KEYS,
    UNMATCHED_PATIENTS,
    UNMATCHED_ORGANIZATIONS,
    UNMATCHED_PAYERS,
    NEGATIVE_COSTS,
    COVERAGE_EXCEEDS_CLAIM,
    STOP_BEFORE_START,
]
# The row checks that need no other table.
OWN_CHECKS = [MISSING_KEYS, NEGATIVE_COSTS, COVERAGE_EXCEEDS_CLAIM, STOP_BEFORE_START]
VALIDITY_CHECKS = [NEGATIVE_COSTS, COVERAGE_EXCEEDS_CLAIM, STOP_BEFORE_START]


def missing_keys_condition() -> Column:
    return F.col("start_time").isNull() | F.col("patient_id").isNull()


def negative_costs_condition() -> Column:
    return F.coalesce(
        (F.col("base_encounter_cost") < 0)
        | (F.col("total_claim_cost") < 0)
        | (F.col("payer_coverage") < 0),
        F.lit(False),
    )


def coverage_exceeds_claim_condition() -> Column:
    return F.coalesce(F.col("payer_coverage") > F.col("total_claim_cost"), F.lit(False))


def stop_before_start_condition() -> Column:
    return F.coalesce(F.col("stop_time") < F.col("start_time"), F.lit(False))


def dimension_keys(dim: DataFrame, key_name: str) -> DataFrame:
    return dim.select(uuid_key(F.col("id")).alias(key_name)).where(F.col(key_name).isNotNull()).distinct()


def with_match_flags(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """Encounters with normalized keys and three never-NULL match flags."""
    e = encounters.select(
        "*",
        uuid_key(F.col("patient_id")).alias("_pid"),
        uuid_key(F.col("organization_id")).alias("_oid"),
        uuid_key(F.col("payer_id")).alias("_yid"),
    )
    pk = dimension_keys(patients, "_pk")
    ok = dimension_keys(organizations, "_ok")
    yk = dimension_keys(payers, "_yk")
    joined = (
        e.join(pk, e["_pid"] == pk["_pk"], "left")
        .join(ok, F.col("_oid") == ok["_ok"], "left")
        .join(yk, F.col("_yid") == yk["_yk"], "left")
    )
    return joined.withColumns(
        {
            "_patient_matched": F.col("_pk").isNotNull(),
            "_organization_matched": F.col("_ok").isNotNull(),
            "_payer_matched": F.col("_yk").isNotNull(),
        }
    )


def row_check_conditions() -> dict[str, Column]:
    """Row-level conditions of the seven row checks, over ``with_match_flags`` output."""
    return {
        MISSING_KEYS: missing_keys_condition(),
        UNMATCHED_PATIENTS: ~F.col("_patient_matched"),
        UNMATCHED_ORGANIZATIONS: F.col("_oid").isNotNull() & ~F.col("_organization_matched"),
        UNMATCHED_PAYERS: F.col("_yid").isNotNull() & ~F.col("_payer_matched"),
        NEGATIVE_COSTS: negative_costs_condition(),
        COVERAGE_EXCEEDS_CLAIM: coverage_exceeds_claim_condition(),
        STOP_BEFORE_START: stop_before_start_condition(),
    }


def _check_row(name: str, count: Column) -> list[Column]:
    return [F.lit(name).alias("check_name"), count.cast("bigint").alias("issue_count")]


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def duplicate_ids(encounters: DataFrame) -> DataFrame:
    """Distinct normalized ids held by two or more rows."""
    repeated = (
        encounters.groupBy(packed_key(uuid_key(F.col("id"))).alias("_id"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    return repeated.agg(*_check_row(DUPLICATE_IDS, F.count(F.lit(1))))


def _single(encounters: DataFrame, name: str, cond: Column) -> DataFrame:
    return encounters.agg(*_check_row(name, _count_if(cond)))


def missing_keys(encounters: DataFrame) -> DataFrame:
    return _single(encounters, MISSING_KEYS, missing_keys_condition())


def negative_costs(encounters: DataFrame) -> DataFrame:
    return _single(encounters, NEGATIVE_COSTS, negative_costs_condition())


def coverage_exceeds_claim(encounters: DataFrame) -> DataFrame:
    return _single(encounters, COVERAGE_EXCEEDS_CLAIM, coverage_exceeds_claim_condition())


def stop_before_start(encounters: DataFrame) -> DataFrame:
    return _single(encounters, STOP_BEFORE_START, stop_before_start_condition())


def _unmatched(encounters: DataFrame, dim: DataFrame, column: str, name: str, null_counts: bool) -> DataFrame:
    e = encounters.groupBy(uuid_key(F.col(column)).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    if not null_counts:
        e = e.where(F.col("_k").isNotNull())
    keys = dimension_keys(dim, "_dk")
    orphans = e.join(keys, e["_k"] == keys["_dk"], "left_anti")
    return orphans.agg(*_check_row(name, F.coalesce(F.sum("_rows"), F.lit(0))))


def unmatched_patients(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows whose patient id matches no patient; a NULL id counts."""
    return _unmatched(encounters, patients, "patient_id", UNMATCHED_PATIENTS, True)


def unmatched_organizations(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    return _unmatched(encounters, organizations, "organization_id", UNMATCHED_ORGANIZATIONS, False)


def unmatched_payers(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    return _unmatched(encounters, payers, "payer_id", UNMATCHED_PAYERS, False)


def with_status(checks: DataFrame) -> DataFrame:
    return checks.select(
        "check_name",
        "issue_count",
        F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("REVIEW")).alias("status"),
    ).orderBy(F.desc("issue_count"), "check_name")


def _own_check_counts(encounters: DataFrame) -> DataFrame:
    """One row per check of ``OWN_CHECKS``, from a single aggregate over the encounters."""
    conds = row_check_conditions()
    counts = encounters.agg(*(_count_if(conds[n]).alias(f"c{i}") for i, n in enumerate(OWN_CHECKS)))
    stack = "stack({n}, {pairs}) as (check_name, issue_count)".format(
        n=len(OWN_CHECKS),
        pairs=", ".join(f"'{name}', c{i}" for i, name in enumerate(OWN_CHECKS)),
    )
    return counts.selectExpr(stack)


def quality_checks(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """The eight checks as (check_name, issue_count), unordered."""
    return (
        _own_check_counts(encounters)
        .unionByName(unmatched_patients(encounters, patients))
        .unionByName(unmatched_organizations(encounters, organizations))
        .unionByName(unmatched_payers(encounters, payers))
        .unionByName(duplicate_ids(encounters))
    )


def quality_report(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """Always eight rows with PASS or REVIEW, failing checks first."""
    return with_status(quality_checks(encounters, patients, organizations, payers))


def trend_by_month(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """Per start month and row check: failing rows and all rows of the month."""
    flagged = with_match_flags(encounters, patients, organizations, payers).withColumn(
        "encounter_month", month_start(F.col("start_time"))
    )
    conds = row_check_conditions()
    grouped = flagged.groupBy("encounter_month").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        *(_count_if(conds[n]).alias(f"c{i}") for i, n in enumerate(ROW_CHECKS)),
    )
    stack = "stack({n}, {pairs}) as (check_name, issue_count)".format(
        n=len(ROW_CHECKS),
        pairs=", ".join(f"'{name}', c{i}" for i, name in enumerate(ROW_CHECKS)),
    )
    return grouped.selectExpr("encounter_month", stack, "encounter_count").orderBy(
        F.col("encounter_month").asc_nulls_last(), "check_name"
    )


def validity_detail(encounters: DataFrame) -> DataFrame:
    """One row per encounter row and validity check it fails."""
    conds = {
        NEGATIVE_COSTS: negative_costs_condition(),
        COVERAGE_EXCEEDS_CLAIM: coverage_exceeds_claim_condition(),
        STOP_BEFORE_START: stop_before_start_condition(),
    }
    failed = encounters.select(
        F.explode(
            F.filter(
                F.array(*(F.when(c, F.lit(n)) for n, c in conds.items())), lambda x: x.isNotNull()
            )
        ).alias("check_name"),
        uuid_key(F.col("id")).alias("encounter_id"),
        "start_time",
        "stop_time",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
    )
    return failed


def orphan_detail(
    encounters: DataFrame, patients: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    flagged = with_match_flags(encounters, patients, organizations, payers)
    conds = row_check_conditions()
    out = flagged.select(
        uuid_key(F.col("id")).alias("encounter_id"),
        F.col("_pid").alias("patient_id"),
        F.col("_oid").alias("organization_id"),
        F.col("_yid").alias("payer_id"),
        conds[UNMATCHED_PATIENTS].alias("patient_orphan"),
        conds[UNMATCHED_ORGANIZATIONS].alias("organization_orphan"),
        conds[UNMATCHED_PAYERS].alias("payer_orphan"),
    )
    return out.where(F.col("patient_orphan") | F.col("organization_orphan") | F.col("payer_orphan"))


def duplicates_detail(encounters: DataFrame) -> DataFrame:
    """Each repeated normalized id with its rows, distinct versions and spellings."""
    others = [c for c in schemas.column_names("encounters") if c != "id"]
    keyed = encounters.select(
        uuid_key(F.col("id")).alias("encounter_id"),
        F.col("id").alias("_raw"),
        F.struct(*others).alias("_version"),
    )
    grouped = keyed.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_version").alias("version_count"),
        F.count_distinct("_raw").alias("spelling_count"),
    )
    return grouped.where(F.col("row_count") > 1)


def duration_plausibility(encounters: DataFrame, max_duration_hours) -> DataFrame:
    """Rows whose exact duration is strictly above the bound; NULLs pass."""
    hours = duration_hours(F.col("start_time"), F.col("stop_time"))
    bound = F.lit(str(max_duration_hours)).cast("decimal(31,11)")
    checks = encounters.agg(*_check_row(IMPLAUSIBLE_DURATION, _count_if(hours > bound)))
    return checks.select(
        "check_name",
        "issue_count",
        F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("REVIEW")).alias("status"),
    )


def freshness(encounters: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Whole days from the latest start to ``as_of``; PASS within ``max_age_days``."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp")
    latest = encounters.agg(F.max("start_time").alias("latest_start_time"))
    micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("latest_start_time"))
    days = F.floor(micros / F.lit(86400 * 1000000)).cast("bigint")
    return latest.select(
        F.lit(DATA_FRESHNESS).alias("check_name"),
        "latest_start_time",
        days.alias("days_since_latest"),
    ).select(
        "check_name",
        "latest_start_time",
        "days_since_latest",
        F.when(F.col("days_since_latest") <= max_age_days, F.lit("PASS"))
        .otherwise(F.lit("REVIEW"))
        .alias("status"),
    )


def report_with_gaps(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    as_of,
    max_age_days: int,
    max_duration_hours,
) -> DataFrame:
    """The eight checks plus duration plausibility and freshness: ten rows."""
    eight = quality_checks(encounters, patients, organizations, payers)
    duration = duration_plausibility(encounters, max_duration_hours).select("check_name", "issue_count")
    fresh = freshness(encounters, as_of, max_age_days).select(
        "check_name", F.when(F.col("status") == "REVIEW", 1).otherwise(0).cast("bigint").alias("issue_count")
    )
    return with_status(eight.unionByName(duration).unionByName(fresh))


def constraint_violations(tables) -> DataFrame:
    """Declared-constraint counts for the four tables: 21 rows, zeros included."""
    parts = []
    order = 0
    for table in ("patients", "organizations", "payers", "encounters"):
        df = tables.get(table)
        aggs = []
        labels = []
        for col in schemas.REQUIRED[table]:
            aggs.append(_count_if(F.col(col).isNull()).alias(f"n{len(aggs)}"))
            labels.append((col, "not_null"))
        for col in schemas.UUID_COLUMNS[table]:
            aggs.append(_count_if(F.col(col).isNotNull() & ~is_uuid(F.col(col))).alias(f"n{len(aggs)}"))
            labels.append((col, "uuid_format"))
        counts = df.agg(*aggs)
        stack = "stack({n}, {rows}) as (table_name, column_name, rule, violation_count, _order)".format(
            n=len(labels),
            rows=", ".join(
                f"'{table}', '{c}', '{r}', n{i}, {order + i}" for i, (c, r) in enumerate(labels)
            ),
        )
        order += len(labels)
        parts.append(counts.selectExpr(stack))
        repeated = (
            df.groupBy(packed_key(uuid_key(F.col("id"))).alias("_id"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_id").isNotNull() & (F.col("_rows") > 1))
        )
        parts.append(
            repeated.agg(
                F.lit(table).alias("table_name"),
                F.lit("id").alias("column_name"),
                F.lit("primary_key").alias("rule"),
                F.count(F.lit(1)).alias("violation_count"),
                F.lit(order).alias("_order"),
            )
        )
        order += 1
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


def violating_rows(df: DataFrame, table: str) -> DataFrame:
    """``input_count`` and ``violating_count`` of one table: rows that break at least one declared constraint.

    Rows are first counted per normalized id, which Spark combines map-side, so
    an id with very many rows costs no more than any other.
    """
    missing = [F.col(c).isNull() for c in schemas.REQUIRED[table]]
    malformed = [F.col(c).isNotNull() & ~is_uuid(F.col(c)) for c in schemas.UUID_COLUMNS[table]]
    bad = reduce(lambda a, b: a | b, missing + malformed)
    per_id = df.groupBy(uuid_key(F.col("id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(bad).alias("_bad"))
    repeated = F.col("_id").isNotNull() & (F.col("_rows") > 1)
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return per_id.agg(
        F.lit(table).alias("table_name"),
        total(F.col("_rows")).alias("input_count"),
        total(F.when(repeated, F.col("_rows")).otherwise(F.col("_bad"))).alias("violating_count"),
    )
