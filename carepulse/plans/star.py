"""A star schema: five fact tables that share patient, payer and organization dimensions.

Each dimension holds its source rows and one Unknown member. Every fact row
points at one member of each dimension that applies to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.keys import normalize_uuid, uuid_key
from carepulse.plans.refresh import ConstraintError
from carepulse.session import work_dir
from carepulse.sources.tables import read_table

UNKNOWN_KEY = 0
UNKNOWN = "Unknown"

# The source column of each dimension in each fact table.
FACTS = {
    "encounters": {"patients": "patient_id", "payers": "payer_id", "organizations": "organization_id"},
    "procedures": {"patients": "patient_id"},
    "medications": {"patients": "patient_id", "payers": "payer_id"},
    "immunizations": {"patients": "patient_id"},
    "claims": {"patients": "patient_id", "payers": "payer_id"},
}
DIMENSIONS = {"patients": "patient_key", "payers": "payer_key", "organizations": "organization_key"}


def dimension(source: DataFrame, key: str) -> DataFrame:
    """The source rows with a surrogate ``key`` each, and the Unknown member with all else NULL.

    Keys are unique but may have gaps; they are fixed once the table is written.
    """
    members = source.select((F.monotonically_increasing_id() + UNKNOWN_KEY + 1).alias(key), *source.columns)
    unknown = source.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias(key), F.lit(UNKNOWN).alias("id"))
    return members.unionByName(unknown, allowMissingColumns=True)


def fact(source: DataFrame, links: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Every source row once, with the key of the member that each link finds, else the Unknown member's.

    ``links`` maps a key column to the source column and the written dimension.
    """
    out = source
    for key, (column, members) in links.items():
        known = members.where(F.col(key) != UNKNOWN_KEY).select(normalize_uuid(F.col("id")).alias("_id"), F.col(key).alias("_key"))
        out = out.join(known.where("_id IS NOT NULL"), normalize_uuid(F.col(column)) == F.col("_id"), "left").withColumn(
            key, F.coalesce("_key", F.lit(UNKNOWN_KEY))).drop("_id", "_key")
    return out


def build(spark: SparkSession, folder: str, out: str) -> None:
    """Write the three dimensions and then the five facts below ``out``.

    Raises ``ConstraintError`` before any fact is written if a dimension holds
    two spellings of one id, which would multiply fact rows.
    """
    for name, key in DIMENSIONS.items():
        source = read_table(spark, folder, name)
        repeated = source.where("id IS NOT NULL").groupBy(uuid_key(F.col("id")).alias("id")).count().where("count > 1").first()
        if repeated:
            raise ConstraintError(f"{name}.id repeats: {repeated.id}")
        dimension(source, key).write.parquet(f"{out}/dimensions/{name}")
    for name, columns in FACTS.items():
        links = {DIMENSIONS[d]: (column, spark.read.parquet(f"{out}/dimensions/{d}")) for d, column in columns.items()}
        fact(read_table(spark, folder, name), links).write.parquet(f"{out}/facts/{name}")


def coverage(spark: SparkSession, out: str) -> DataFrame:
    """Per fact and dimension: rows, rows that point at a source member, all others, and members in use."""
    found = F.col("key") != UNKNOWN_KEY
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{out}/facts/{name}").groupBy(F.col(DIMENSIONS[d]).alias("key")).agg(F.count("*").alias("n")).agg(
            F.lit(name).alias("fact_table"), F.lit(d).alias("dimension_table"), rows(F.lit(True)).alias("fact_count"),
            rows(found).alias("matched_count"), rows(~found).alias("unknown_count"), F.count_if(found).alias("members_used"))
        for name, columns in FACTS.items() for d in columns))


def conformed_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "star")
    build(spark, folder, out)
    return coverage(spark, out)
