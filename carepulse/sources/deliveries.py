"""Delivered CSV files: picking deliveries and splitting them into records.

``source_files`` holds one row per delivered file with its whole text. A file
is identified by its name; a name delivered again later is a repeat and is not
loaded twice, and rows equal in name and arrival time are copies.

Splitting a file into records needs the CSV quoting state (quoted fields may
hold line breaks), so it runs per file in an Arrow-batched ``mapInArrow``
with Python's own CSV tokenizer. Only the split happens in Python: typing and
validation of the fields are built-in column expressions applied afterwards.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FILE_KINDS = ("encounters", "organizations", "patients", "payers")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("record_number", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType(), True)),
        T.StructField("raw_record", T.StringType()),
    ]
)

# Records emitted per Arrow batch, so one very large file never becomes one
# very large batch.
_OUTPUT_BATCH = 5000


def distinct_deliveries(source_files: DataFrame) -> DataFrame:
    """Each delivery once: rows equal in file name and arrival time are copies."""
    return source_files.dropDuplicates(["file_name", "received_at"])


def first_deliveries(source_files: DataFrame) -> DataFrame:
    """The earliest delivery of each file name; later deliveries are repeats.

    Copies are dropped first, an aggregation Spark combines map-side, so a
    file delivered in very many copies never gathers them in one task; the
    window then ranks only the distinct deliveries of each name.
    """
    w = Window.partitionBy("file_name").orderBy(F.col("received_at").asc())
    return (
        distinct_deliveries(source_files)
        .withColumn("_delivery", F.row_number().over(w))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def delivery_counts(source_files: DataFrame) -> DataFrame:
    """Per file name: its kind, first arrival and number of delivered rows."""
    return source_files.groupBy("file_name").agg(
        F.min_by("file_kind", "received_at").alias("file_kind"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("delivery_count"),
    )


def _lines(text: str) -> Iterator[str]:
    """Lines with their ends, cut at line feeds only, one at a time."""
    at = 0
    while at < len(text):
        end = text.find("\n", at) + 1 or len(text)
        yield text[at:end]
        at = end


def _strip_line_end(text: str) -> str:
    if text.endswith("\r\n"):
        return text[:-2]
    if text.endswith("\n"):
        return text[:-1]
    return text


def split_records(content: str) -> Iterator[tuple[int, list[str | None] | None, str]]:
    """Yield (record_number, fields, raw_record) for each record after the header.

    A leading byte-order mark and the header line are dropped and blank lines
    are skipped; records are numbered from 1 among the rest. An unquoted empty
    field is ``None``, a quoted empty field ``''``. A record the tokenizer
    cannot read gives ``None`` fields, which the load rejects as malformed.
    Fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    if content.startswith("\ufeff"):
        content = content[1:]
    consumed: list[str] = []

    def feed() -> Iterator[str]:
        for line in _lines(content):
            consumed.append(line)
            yield line

    reader = csv.reader(feed(), quoting=csv.QUOTE_NOTNULL, strict=False)
    header_seen = False
    number = 0
    while True:
        del consumed[:]
        try:
            fields: list[str | None] | None = next(reader)
        except StopIteration:
            return
        except csv.Error:
            fields = None
        if not header_seen:
            header_seen = True
            continue
        if fields == []:
            continue
        number += 1
        yield number, fields, _strip_line_end("".join(consumed))


def record_fields(raw: str) -> list[str | None] | None:
    """Fields of one record's text, by the rules of ``split_records``; None if it cannot be read."""
    csv.field_size_limit(sys.maxsize)
    try:
        return next(csv.reader(_lines(raw), quoting=csv.QUOTE_NOTNULL), [])
    except csv.Error:
        return None


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each file, one file's text at a time."""
    schema = to_arrow_schema(RECORD_SCHEMA)
    for batch in batches:
        for name, received, kind, content in zip(*batch.columns):
            found = split_records(content.as_py() or "")
            while part := list(islice(found, _OUTPUT_BATCH)):
                whole = [pa.repeat(value, len(part)).cast(schema.field(i).type) for i, value in enumerate((name, received, kind))]
                yield pa.RecordBatch.from_arrays(
                    [*whole, *(pa.array(c, schema.field(i).type) for i, c in enumerate(zip(*part), 3))], schema=schema)


def records(deliveries: DataFrame) -> DataFrame:
    """One row per CSV record of each delivery: its fields as text and its raw text."""
    return deliveries.select("file_name", "received_at", "file_kind", "content").mapInArrow(
        _split_batches, RECORD_SCHEMA
    )
