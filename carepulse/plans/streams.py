"""The continuous jobs of ``carepulse.streaming.feed`` run over a table folder.

Each job starts its stream with a fresh state folder under the shared
checkpoint folder, processes every delivery available now, and returns its
result table read back. Calling the feed functions with a kept state folder
instead resumes a stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import work_dir
from carepulse.streaming import feed


def stream_encounter_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_encounter_ingest(spark, folder, work_dir(spark, "stream_encounter_ingest"))


def stream_encounter_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_encounter_upsert(spark, folder, work_dir(spark, "stream_encounter_upsert"))


def stream_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_monthly_volume(spark, folder, work_dir(spark, "stream_monthly_volume"))


def stream_payer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_payer_coverage(spark, folder, work_dir(spark, "stream_payer_coverage"))


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_quality_counts(spark, folder, work_dir(spark, "stream_quality_counts"))


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_late_arrivals(spark, folder, work_dir(spark, "stream_late_arrivals"))


def stream_daily_volume_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stream_daily_volume_watermark(spark, folder, work_dir(spark, "stream_daily_volume_watermark"))
