"""Every version of every encounter with the time in which it was the valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.keys import normalize_uuid
from carepulse.operators.merge import WINNER_ORDER, split_by_ids


def normalized(rows: DataFrame) -> list:
    """The encounter columns, well-formed ids in their normal spelling, malformed ones as they are."""
    keys = schemas.UUID_COLUMNS["encounters"]
    return [F.coalesce(normalize_uuid(F.col(c)), F.col(c)).alias(c) if c in keys else F.col(c) for c in schemas.column_names("encounters")]


def version_history(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored rows as version 0 and delivered records as versions 1 and up, each valid until the next.

    ``delivered`` has accepted records with ``received_at``, ``file_name`` and
    ``record_number``, which order the versions of an id. Versions are numbered
    within a day of arrival and then over days, so an id with very many
    versions is spread over tasks. Stored rows that share an id all stay.
    """
    cols = schemas.column_names("encounters")
    dated = delivered.withColumn("_day", F.to_date("received_at"))
    order = [F.col(c) for c in WINNER_ORDER]
    in_day = Window.partitionBy("id", "_day").orderBy(*order)
    by_day = Window.partitionBy("id").orderBy("_day")
    days = dated.groupBy("id", "_day").agg(F.count("*").alias("_n"), F.min("received_at").alias("_first")).select(
        "id", "_day", F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_day).alias("_next_day"), F.when(F.row_number().over(by_day) == 1, F.col("_first")).alias("_first"))
    versions = dated.select(
        *cols, "_day", "received_at", F.row_number().over(in_day).alias("_number"), F.lead("received_at").over(in_day).alias("_next")).join(
        days, ["id", "_day"]).select(
        *cols, (F.col("_before") + F.col("_number")).cast("int").alias("version_number"), F.col("received_at").alias("valid_from"),
        F.coalesce("_next", "_next_day").alias("valid_to"))
    replaced = days.where("_first IS NOT NULL").select(F.col("id").alias("_key"), F.col("_first").alias("valid_to"))
    known, others = split_by_ids(stored.select(*normalized(stored)), F.col("id"), delivered)
    known = known.join(replaced, F.col("id") == F.col("_key"), "left").drop("_key")
    base = others.withColumn("valid_to", F.lit(None).cast("timestamp")).unionByName(known).select(
        *cols, F.lit(0).alias("version_number"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return base.unionByName(versions).withColumn("is_current", F.col("valid_to").isNull())
