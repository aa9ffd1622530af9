"""Continuous jobs over the delivered-file feed.

The feed is ``source_files`` read with Spark's file stream source: new Parquet
files under the table's path are picked up as they land. Each job is one
Structured Streaming query whose progress lives in a checkpoint under its state
folder; its ``foreachBatch`` hands each micro-batch of deliveries to the
persisted ingest (``carepulse.plans.ingest``), which loads every file name once
and writes the batch's records and partial results before committing the batch
in its ledger. A micro-batch replayed after a stop therefore either finds its
deliveries committed and adds nothing, or redoes the uncommitted batch in full,
so results never lose or repeat a record, whatever the batch split.

Running aggregates keep totals by key. A batch adds its own sums to the parts of
the totals that it touches, and to the output table, so that the output is right
after every batch without reading earlier ones again. ``daily_volume_watermark`` is the one job that drops data by design:
it is a plain windowed aggregation with an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.keys import uuid_key
from carepulse.functions.money import money, percent
from carepulse.functions.timefn import month_start
from carepulse.operators import loads, model, quality
from carepulse.plans import ingest
from carepulse.sources import deliveries
from carepulse.sources.tables import read_table, table_path

SOURCE_SCHEMA = "file_name string, file_kind string, received_at timestamp, content string"

DEFAULT_LATE_DAYS = 30
DEFAULT_LATENESS = "30 days"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def delivery_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ``source_files`` table of ``folder`` as a stream of deliveries.

    A table stored as a folder is watched for new part files; a table stored
    as one file is watched by name inside its parent folder.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, "source_files")
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_until_caught_up(stream: DataFrame, state: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``handle``, checkpointed under ``state``.

    A later call with the same ``state`` resumes where the checkpoint stopped.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest_stream(
    spark: SparkSession,
    folder: str,
    state: str,
    kind: str = "encounters",
    merge_tables: bool = False,
    on_batch: Callable[[ingest.Batch], None] | None = None,
    files_per_trigger: int | None = None,
) -> None:
    """Feed the deliveries of one kind into the persisted ingest at ``state``."""

    def stored(table: str) -> DataFrame:
        return read_table(spark, folder, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest(
            spark,
            batch.where(F.col("file_kind") == kind),
            state,
            stored,
            merge_tables=merge_tables,
            on_batch=on_batch,
            feed_batch=batch_id,
        )

    run_until_caught_up(delivery_stream(spark, folder, files_per_trigger), state, handle)


def _empty_encounters(spark: SparkSession) -> DataFrame:
    schema = schemas.struct_type("encounters")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame([], f"{cols}, file_name string, received_at timestamp, record_number int")


def accepted_encounters(spark: SparkSession, state: str) -> DataFrame:
    loaded = ingest.loaded_records(spark, state, "encounters")
    if loaded is None:
        return _empty_encounters(spark)
    return loaded.select(*schemas.column_names("encounters"), *loads.DELIVERY_COLUMNS)


def _records(batch: ingest.Batch) -> DataFrame:
    records = batch.records("encounters")
    return _empty_encounters(batch.spark) if records is None else records


# Continuous load and upsert.


def stream_encounter_ingest(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Accepted encounter records of first deliveries, appended batch by batch."""
    ingest_stream(spark, folder, state)
    return accepted_encounters(spark, state)


def stream_encounter_upsert(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """The stored encounters with every batch of deliveries merged in as it arrives."""
    ingest_stream(spark, folder, state, merge_tables=True)
    current = ingest.current_table(spark, state, "encounters", read_table(spark, folder, "encounters"))
    return current.select(*schemas.column_names("encounters"), "last_received_at")


# Running aggregates.


MONTHLY_SCHEMA = "encounter_month date, encounter_count bigint, distinct_patient_count bigint"


def add_monthly_volume(batch: ingest.Batch) -> None:
    """Count the batch's encounters, and the patients not seen before in a month."""
    sums = _records(batch).groupBy(
        month_start(F.col("start_time")).alias("encounter_month"), uuid_key(F.col("patient_id")).alias("patient_key")
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = batch.add("monthly_patients", ["encounter_month", "patient_key"], sums)
    if totals is not None:
        new = F.col("patient_key").isNotNull() & (F.col("n_before") == 0)
        batch.add("monthly_volume", ["encounter_month"], totals.where("n > n_before").groupBy("encounter_month").agg(
            F.sum(F.col("n") - F.col("n_before")).alias("encounter_count"), F.count_if(new).alias("distinct_patient_count")))


def _output(spark: SparkSession, state: str, name: str, schema: str) -> DataFrame:
    """An output table as the last committed batch leaves it."""
    empty = spark.createDataFrame([], schema)
    found = ingest.current_table(spark, state, name)
    return empty if found is None else found.select(*empty.columns)


def stream_monthly_volume(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Encounters and distinct patients per start month, no record dropped as late."""
    ingest_stream(spark, folder, state, on_batch=add_monthly_volume)
    return _output(spark, state, "monthly_volume", MONTHLY_SCHEMA)


def payer_coverage_from(parts: DataFrame, payers: DataFrame) -> DataFrame:
    """The payer coverage report from the sums of each payer id."""
    lk = model.payer_lookup(payers)
    named = parts.join(lk, parts["payer_key"] == lk["_payer_key"], "left").select(
        F.coalesce(F.col("_payer_name"), F.lit(model.UNMATCHED_PAYER)).alias("payer_name"),
        "n",
        "claim",
        "coverage",
        "has_claim",
        "has_coverage",
    )
    grouped = named.groupBy("payer_name").agg(
        F.sum("n").cast("bigint").alias("encounter_count"),
        F.when(F.sum("has_claim") > 0, F.sum("claim")).alias("_claim"),
        F.when(F.sum("has_coverage") > 0, F.sum("coverage")).alias("_coverage"),
    )
    return grouped.select(
        "payer_name",
        "encounter_count",
        money(F.col("_claim")).alias("total_claim_cost"),
        money(F.col("_coverage")).alias("total_payer_coverage"),
        percent(F.col("_coverage"), F.col("_claim")).alias("payer_coverage_percent"),
    )


def stream_payer_coverage(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Payer coverage over the streamed encounter records, written anew with every batch.

    Sums are kept by payer id; the report over them has a row per payer name.
    """
    payers = read_table(spark, folder, "payers")
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,2)")

    def add(batch: ingest.Batch) -> None:
        sums = _records(batch).groupBy(uuid_key(F.col("payer_id")).alias("payer_key")).agg(
            F.count(F.lit(1)).alias("n"), F.count("total_claim_cost").alias("has_claim"), F.count("payer_coverage").alias("has_coverage"),
            amount("total_claim_cost").alias("claim"), amount("payer_coverage").alias("coverage"))
        changed = batch.add("payer_sums", ["payer_key"], sums)
        if changed is None:
            return
        before = ingest.current_table(spark, state, "payer_sums")
        if before is not None:
            kept = changed.select(F.col("payer_key").alias("_key"))
            changed = changed.unionByName(before.join(kept, F.col("payer_key").eqNullSafe(F.col("_key")), "left_anti"))
        batch.append("payer_coverage", payer_coverage_from(changed, payers))

    ingest_stream(spark, folder, state, on_batch=add)
    reports = ingest.appended(spark, state, "payer_coverage")
    if reports is None:
        return payer_coverage_from(spark.createDataFrame(
            [], "payer_key string, n bigint, has_claim bigint, has_coverage bigint, claim decimal(36,2), coverage decimal(36,2)"), payers)
    return reports.where(F.col("batch") == reports.agg(F.max("batch")).first()[0]).drop("batch")


STREAM_CHECKS = {
    quality.NEGATIVE_COSTS: quality.negative_costs_condition,
    quality.COVERAGE_EXCEEDS_CLAIM: quality.coverage_exceeds_claim_condition,
    quality.STOP_BEFORE_START: quality.stop_before_start_condition,
}


def add_quality_counts(batch: ingest.Batch) -> None:
    """Count the batch's invalid records, and the ids that now have a second record."""
    records = _records(batch)
    ids = batch.add("encounter_ids", ["id_key"], records.where("id IS NOT NULL").groupBy(uuid_key(F.col("id")).alias("id_key")).agg(
        F.count(F.lit(1)).alias("n")))
    checks = F.array(*(F.struct(F.lit(name).alias("check_name"), F.coalesce(broken().cast("bigint"), F.lit(0)).alias("n"))
                       for name, broken in STREAM_CHECKS.items()))
    found = records.select(F.inline(checks)).groupBy("check_name").agg(F.sum("n").alias("issue_count"))
    if ids is not None:
        found = found.unionByName(ids.agg(
            F.lit(quality.DUPLICATE_IDS).alias("check_name"), F.count_if((F.col("n") > 1) & (F.col("n_before") < 2)).alias("issue_count")))
    batch.add("quality_counts", ["check_name"], found)


def stream_quality_counts(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Repeated ids and the three row-level validity counts over the streamed records."""
    ingest_stream(spark, folder, state, on_batch=add_quality_counts)
    names = spark.createDataFrame([(name,) for name in (quality.DUPLICATE_IDS, *STREAM_CHECKS)], "check_name string")
    counts = _output(spark, state, "quality_counts", "check_name string, issue_count bigint")
    return names.join(counts, "check_name", "left").select("check_name", F.coalesce("issue_count", F.lit(0)).alias("issue_count"))


# Timeliness of the feed.


def late_records(records: DataFrame, late_days: int) -> DataFrame:
    """Records received strictly more than ``late_days`` days after the encounter started."""
    lag_seconds = (F.unix_micros("received_at") - F.unix_micros("start_time")).cast("double") / 1e6
    return records.where(lag_seconds > F.lit(late_days * 86400)).select(
        uuid_key(F.col("id")).alias("encounter_id"),
        "file_name",
        "record_number",
        "start_time",
        "received_at",
        (lag_seconds / 86400.0).alias("lag_days"),
    )


def stream_late_arrivals(
    spark: SparkSession, folder: str, state: str, late_days: int = DEFAULT_LATE_DAYS
) -> DataFrame:
    """Accepted records that arrived late, flagged batch by batch."""
    ingest_stream(spark, folder, state, on_batch=lambda batch: batch.append("late", late_records(_records(batch), late_days)))
    parts = ingest.appended(spark, state, "late")
    if parts is None:
        return late_records(_empty_encounters(spark), late_days)
    return parts.drop("batch")


def daily_volume_stream(deliveries_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Encounter counts per UTC start day, final once the watermark passes the day.

    Accepted records of the first delivery of each file are counted, later
    deliveries of its name are repeats; a record whose
    start lies behind the watermark (latest start seen minus ``lateness``) when
    it arrives is dropped, which is the point of a bounded-lateness feed.
    """
    first = deliveries_stream.where(F.col("file_kind") == "encounters").dropDuplicates(["file_name"])
    records = loads.accepted(deliveries.records(first), "encounters")
    return (
        records.where(F.col("start_time").isNotNull())
        .withWatermark("start_time", lateness)
        .groupBy(F.window("start_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("encounter_count"))
        .select(
            F.to_date(F.col("window.start")).alias("encounter_day"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "encounter_count",
        )
    )


def stream_daily_volume_watermark(
    spark: SparkSession, folder: str, state: str, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Closed days written in append mode to ``state``/daily; returns what was written."""
    query = (
        daily_volume_stream(delivery_stream(spark, folder), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state}/daily")
        .option("checkpointLocation", f"{state}/_checkpoint_daily")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(
        "encounter_day date, window_start timestamp, window_end timestamp, encounter_count bigint"
    ).parquet(f"{state}/daily")
