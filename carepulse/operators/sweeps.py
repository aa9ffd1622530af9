"""Running totals over events in time order.

A key's events are cut into calendar years. Each year is added up on its own and
starts from the sum of the years before it, so a key that holds a large share of
all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(events: DataFrame, keys: list[str], time: str, change: str) -> DataFrame:
    """Add ``total``: the sum of ``change`` over all events of the same ``keys`` up to this one.

    ``events`` has one row per key and time; null keys count as a key.
    """
    rows = events.withColumn("_year", F.year(time))
    within = Window.partitionBy(*keys, "_year").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy(*keys, "_year").agg(F.sum(change).alias("_sum"))
    before = years.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_year").alias("_from"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.withColumn("_local", F.sum(change).over(within)).join(before, [*same, F.col("_year") == F.col("_from")]).select(
        *events.columns, (F.col("_local") + F.col("_before")).alias("total"))
