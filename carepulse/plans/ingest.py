"""A persisted, restartable ingest of delivered files into merged tables.

One state folder (on the cluster's shared storage) holds:

* ``deliveries/batch=N``: the deliveries that batch N took in, one row per
  (file_name, received_at) with its kind, number of copies, whether it was
  loaded (only the first delivery of a name is) and its record outcomes;
* ``staged/batch=N``: the checked records of the files loaded by batch N;
* ``loaded/<table>/batch=N``: the accepted, typed records of batch N;
* ``quarantine/batch=N``: the records batch N rejected, with the first rule broken;
* ``tables/<name>``: the merged tables and running totals, by hash of their key;
* ``changes/batch=N/<name>``: the parts of them that batch N replaces;
* ``commits/batch=N``: one row in one file, which commits batch N.

Batches commit in order, so all that is numbered up to the last commit counts
and a batch stopped before its commit is redone under the same number. The
parts of a table that a batch changes are written beside it first and put into
place after the commit; the next run does so again if a stop came between.
Putting a part into place twice changes nothing. A delivery of few records thus
rewrites few parts, and tables are right after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.keys import uuid_key
from carepulse.operators import loads, merge
from carepulse.sources import deliveries

MERGED_TABLES = ("encounters", "patients", "organizations")

# Parts of a merged table. More parts mean less to rewrite for a small delivery, and more files.
BUCKETS = 16

# Records are mostly ids in hex digits, which Parquet's default codec leaves at nearly their full length.
PACKED = {"compression": "zstd"}


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, state: str) -> Row | None:
    """The last committed batch: its number, the feed's own number for it, and the tables it leaves."""
    done = _read(spark, f"{state}/commits")
    return None if done is None else done.orderBy(F.desc("batch")).first()


def _committed_part(spark: SparkSession, state: str, path: str) -> DataFrame | None:
    last, part = last_commit(spark, state), _read(spark, path)
    return None if last is None or part is None else part.where(F.col("batch") <= last.batch)


def ledger(spark: SparkSession, state: str) -> DataFrame | None:
    """The committed deliveries, or None before the first batch."""
    return _committed_part(spark, state, f"{state}/deliveries")


def loaded_records(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    """Accepted records of ``table`` from all committed batches."""
    return _committed_part(spark, state, f"{state}/loaded/{table}")


def quarantined(spark: SparkSession, state: str) -> DataFrame | None:
    return _committed_part(spark, state, f"{state}/quarantine")


def appended(spark: SparkSession, state: str, name: str) -> DataFrame | None:
    """The rows that committed batches wrote under ``appended/<name>``."""
    return _committed_part(spark, state, f"{state}/appended/{name}")


def current_table(spark: SparkSession, state: str, table: str, stored: DataFrame | None = None) -> DataFrame | None:
    """A merged table or running total as the committed batches leave it; ``stored`` if none changed it."""
    last = last_commit(spark, state)
    if last is None or table not in last.tables:
        if table == "encounters" and stored is not None:
            return stored.withColumn("last_received_at", F.lit(None).cast("timestamp"))
        return stored
    return spark.read.parquet(f"{state}/tables/{table}").drop("bucket")


class Batch:
    """The tables that one batch changes."""

    def __init__(self, spark: SparkSession, state: str, number: int, tables: list[str]):
        self.spark, self.state, self.number = spark, state, number
        self.tables, self.changed = list(tables), []

    def records(self, table: str) -> DataFrame | None:
        """Accepted records of ``table`` in this batch."""
        return _read(self.spark, f"{self.state}/loaded/{table}/batch={self.number}")

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.state}/appended/{name}/batch={self.number}")

    def change(self, name: str, key: Column, delta: DataFrame, merged: Callable[[DataFrame | None], DataFrame],
               stored: DataFrame | None = None) -> DataFrame | None:
        """Write the parts of table ``name`` that hold keys of ``delta``, as ``merged`` makes them from the present ones.

        ``merged`` gets the rows of these parts, or all of ``stored`` for a
        table that no batch has written yet. Returns the parts written.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
        touched = [row[0] for row in delta.select(bucket).distinct().collect()]
        if not touched:
            return None
        if name in self.tables:
            before = self.spark.read.parquet(f"{self.state}/tables/{name}").where(F.col("bucket").isin(touched)).drop("bucket")
            path = f"{self.state}/changes/batch={self.number}/{name}"
            self.changed.append(name)
        else:  # nobody reads a table before its first commit, so it is written in place
            before, path = stored, f"{self.state}/tables/{name}"
            self.tables.append(name)
        # Each task writes its rows of every part where they are: moving the whole table once more would cost more than its many files.
        merged(before).withColumn("bucket", bucket).write.mode("overwrite").options(**PACKED).partitionBy("bucket").parquet(path)
        return self.spark.read.parquet(path).drop("bucket")

    def add(self, name: str, keys: list[str], sums: DataFrame) -> DataFrame | None:
        """Add ``sums``, one row per ``keys``, to the running totals ``name``.

        Returns the totals of the parts changed, with each value as it was
        before the batch in a column named ``<value>_before``.
        """
        values = [c for c in sums.columns if c not in keys]
        zero = lambda c: F.lit(0).cast(sums.schema[c].dataType)

        def merged(before: DataFrame | None) -> DataFrame:
            new = sums.select(*keys, *values, *(zero(c).alias(f"{c}_before") for c in values))
            if before is not None:
                new = new.unionByName(before.select(*keys, *values, *(F.col(c).alias(f"{c}_before") for c in values)))
            total = lambda c: F.sum(c).cast(sums.schema[c.removesuffix("_before")].dataType).alias(c)
            return new.groupBy(*keys).agg(*(total(c) for c in (*values, *(f"{c}_before" for c in values))))

        return self.change(name, F.struct(*keys), sums, merged)


def _put_in_place(spark: SparkSession, state: str, commit: Row) -> None:
    """Move the changes of a committed batch into their tables."""
    if not commit.changed or _read(spark, f"{state}/applied/batch={commit.batch}") is not None:
        return
    for name in commit.changed:
        spark.read.parquet(f"{state}/changes/batch={commit.batch}/{name}").hint("rebalance", F.col("bucket")).write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **PACKED).partitionBy("bucket").parquet(f"{state}/tables/{name}")
    spark.range(1).write.mode("overwrite").parquet(f"{state}/applied/batch={commit.batch}")


def _new_deliveries(files: DataFrame, done: DataFrame | None, feed: bool) -> DataFrame:
    """Deliveries and copies not taken before, marked loaded when first of a name never loaded.

    A feed hands over each row once. Otherwise ``files`` is the whole table
    each time, so copies counted before are taken off.
    """
    incoming = files.groupBy("file_name", "received_at").agg(
        F.first("file_kind").alias("file_kind"), F.count(F.lit(1)).alias("copies")
    )
    if done is not None:
        if not feed:
            counted = done.groupBy("file_name", "received_at").agg(F.sum("copies").alias("_counted"))
            incoming = incoming.join(counted, ["file_name", "received_at"], "left").withColumn(
                "copies", F.col("copies") - F.coalesce("_counted", F.lit(0))).where("copies > 0").drop("_counted")
        known = done.select("file_name").distinct().withColumn("_known", F.lit(True))
        incoming = incoming.join(known, "file_name", "left")
    else:
        incoming = incoming.withColumn("_known", F.lit(None).cast("boolean"))
    w = Window.partitionBy("file_name").orderBy("received_at")
    return incoming.withColumn(
        "loaded", (F.row_number().over(w) == 1) & F.col("_known").isNull()
    ).drop("_known")


def _merge(table: str, base: DataFrame, delivered: DataFrame) -> DataFrame:
    if table == "encounters":
        return merge.merge_encounters(base, delivered)
    return merge.upsert_dimension(base, delivered, table)


def ingest(
    spark: SparkSession,
    files: DataFrame,
    state: str,
    stored: Callable[[str], DataFrame] | None = None,
    merge_tables: bool = True,
    on_batch: Callable[[Batch], None] | None = None,
    feed_batch: int | None = None,
) -> int:
    """Take in the deliveries among ``files`` not taken before; return the batch number.

    ``files`` has the columns of ``source_files``; ``stored(table)`` gives the
    stored table a merge starts from before any batch. With ``merge_tables``
    off only the loaded records are kept. ``on_batch`` runs after the batch's
    records are written and before it commits; the tables it changes commit
    with the batch. ``feed_batch`` numbers the batches of a feed, which hands
    over each row once but may repeat a batch after a stop. Returns 0 when there
    was nothing new.
    """
    last = last_commit(spark, state)
    if last is not None:
        _put_in_place(spark, state, last)
        if feed_batch is not None and last.feed_batch is not None and feed_batch <= last.feed_batch:
            return 0
    batch = (last.batch if last else 0) + 1
    done = ledger(spark, state)
    fresh_path = f"{state}/incoming/batch={batch}"
    _new_deliveries(files, done, feed_batch is not None).write.mode("overwrite").parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    if fresh.limit(1).count() == 0:
        return 0
    loaded_kinds = {r[0] for r in fresh.where("loaded").select("file_kind").distinct().collect()}

    keys = fresh.where("loaded").select("file_name", "received_at")
    to_load = deliveries.distinct_deliveries(files).join(keys, ["file_name", "received_at"], "left_semi")
    staged_path = f"{state}/staged/batch={batch}"
    checked = loads.checked(deliveries.records(to_load))
    rejected_text = F.when(F.size("_violations") > 0, F.col("raw_record"))  # the fields of accepted records hold all of it
    checked.withColumn("raw_record", rejected_text).write.mode("overwrite").options(**PACKED).parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    for table in sorted(loaded_kinds & set(schemas.TABLES)):
        loads.accepted_checked(staged, table).write.mode("overwrite").options(**PACKED).parquet(
            f"{state}/loaded/{table}/batch={batch}"
        )
    loads.quarantine_checked(staged).write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch}")

    changes = Batch(spark, state, batch, last.tables if last else [])
    for table in MERGED_TABLES:
        if merge_tables and table in loaded_kinds:
            new = changes.records(table)
            changes.change(table, uuid_key(F.col("id")), new, lambda before: _merge(table, before, new), stored(table))
    if on_batch is not None:
        on_batch(changes)

    outcomes = loads.record_outcomes(staged)
    fresh.join(outcomes, ["file_name", "received_at"], "left").select(
        "file_name",
        "file_kind",
        "received_at",
        "copies",
        "loaded",
        F.coalesce("records_accepted", F.lit(0)).cast("bigint").alias("records_accepted"),
        F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"),
    ).write.mode("overwrite").parquet(f"{state}/deliveries/batch={batch}")
    commit = spark.createDataFrame(
        [(feed_batch, changes.tables, changes.changed)], "feed_batch bigint, tables array<string>, changed array<string>")
    commit.coalesce(1).write.mode("overwrite").parquet(f"{state}/commits/batch={batch}")
    _put_in_place(spark, state, last_commit(spark, state))
    return batch


def ledger_report(spark: SparkSession, state: str) -> DataFrame:
    """One row per file name: kind, first arrival, deliveries and first-delivery outcomes."""
    done = ledger(spark, state)
    return done.groupBy("file_name").agg(
        F.min_by("file_kind", "received_at").alias("file_kind"),
        F.min("received_at").alias("first_received_at"),
        F.sum("copies").cast("bigint").alias("delivery_count"),
        F.sum(F.when(F.col("loaded"), F.col("records_accepted")).otherwise(0)).cast("bigint").alias("records_accepted"),
        F.sum(F.when(F.col("loaded"), F.col("records_rejected")).otherwise(0)).cast("bigint").alias("records_rejected"),
    )
