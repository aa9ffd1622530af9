"""Status summaries: table row counts and the encounter date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_TABLES = ("encounters", "organizations", "patients", "payers")


def row_counts(tables) -> DataFrame:
    """Four rows (table_name, row_count) ordered by table name; empty tables give 0."""
    parts = [
        tables.get(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in STATUS_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name")


def date_range(encounters: DataFrame) -> DataFrame:
    """Earliest and latest UTC start date, and the number of encounter rows."""
    start = F.col("start_time")
    return encounters.agg(
        F.to_date(F.min(start)).alias("first_encounter"),
        F.to_date(F.max(start)).alias("last_encounter"),
        F.count(F.lit(1)).alias("encounter_count"),
    )
