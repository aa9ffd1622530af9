"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a base path. Reads are
lazy, so Catalyst prunes columns and pushes filters into each scan. Timestamps
are read as session-zone timestamps; zone-free ones are interpreted as UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, casting zone-free timestamps to timestamps in UTC."""
    prepare(spark)
    df = spark.read.parquet(table_path(folder, name))
    casts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            casts.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            casts.append(F.col(field.name))
    return df.select(*casts)


@dataclass(frozen=True)
class Tables:
    """The four source tables of one snapshot."""

    encounters: DataFrame
    patients: DataFrame
    organizations: DataFrame
    payers: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(
        encounters=read_table(spark, folder, "encounters"),
        patients=read_table(spark, folder, "patients"),
        organizations=read_table(spark, folder, "organizations"),
        payers=read_table(spark, folder, "payers"),
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns in file order with their declared types."""
    return df.select(*(F.col(n).cast(t).alias(n) for n, t in schemas.COLUMNS[table]))
