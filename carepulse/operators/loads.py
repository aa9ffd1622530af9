"""Strict typing of delivered CSV records, and the records it rejects.

Fields bind by position to a table's declared columns. Every rule is a built-in
column expression, so validation stays in the JVM and runs in the same stage as
the record split. Rules, checked in this order:

* ``field_count``: the record has another number of fields than the table has
  columns (column ``*``); such a record is not checked further;
* ``type``: a non-NULL field that is not a value of its column's type: a UUID
  (trimmed, braces and hyphens dropped, 32 hex digits), an ISO-8601 timestamp
  with a date, a time and a zone, a calendar date ``YYYY-MM-DD``, a plain
  decimal that fits its precision after rounding half away from zero to its
  scale, or a 32-bit integer without a fraction;
* ``not_null``: a required column that is NULL (a field failing its type is not
  also counted as NULL).

A record is accepted when it breaks no rule. Accepted records carry typed
columns; UUID columns are written lower-case 8-4-4-4-12.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.functions.keys import normalize_uuid

FIELD_COUNT = "field_count"
TYPE = "type"
NOT_NULL = "not_null"

DELIVERY_COLUMNS = ["file_name", "received_at", "record_number"]

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_INTEGER_TEXT = r"^[+-]?\d+$"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def typed_value(raw: Column, name: str, dtype: T.DataType, uuid: bool) -> Column:
    """The field as its column type, NULL when it is NULL or not of that type."""
    text = F.trim(raw)
    if uuid:
        return normalize_uuid(raw)
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))
    if isinstance(dtype, T.DecimalType):
        wide = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("decimal(38,18)"))
        rounded = F.round(wide, dtype.scale)
        limit = F.lit(10 ** (dtype.precision - dtype.scale)).cast("decimal(38,0)")
        return F.when(F.abs(rounded) < limit, rounded.cast(dtype))
    if isinstance(dtype, T.IntegerType):
        wide = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("decimal(38,0)"))
        return F.when(wide.between(_INT_MIN, _INT_MAX), wide.cast("int"))
    return raw


def _violation(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


# The rule expressions are a few hundred column nodes per table; building them
# takes many calls into the JVM, so each is built once per process and reused
# (a column expression holds no data and no reference to a session).
@lru_cache(maxsize=None)
def violations(table: str) -> Column:
    """Array of (rule, column_name) broken by a record of ``table``, in check order."""
    cols = schemas.COLUMNS[table]
    uuids = set(schemas.UUID_COLUMNS[table])
    required = set(schemas.REQUIRED[table])
    wrong_count = F.coalesce(F.size(F.col("fields")) != len(cols), F.lit(True))
    type_checks = []
    null_checks = []
    for i, (name, dtype) in enumerate(cols):
        raw = _field(i)
        value = typed_value(raw, name, dtype, name in uuids)
        type_checks.append(F.when(raw.isNotNull() & value.isNull(), _violation(TYPE, name)))
        if name in required:
            null_checks.append(F.when(raw.isNull(), _violation(NOT_NULL, name)))
    checked = F.filter(F.array(*type_checks, *null_checks), lambda v: v.isNotNull())
    return F.when(wrong_count, F.array(_violation(FIELD_COUNT, "*"))).otherwise(checked)


@lru_cache(maxsize=None)
def typed_columns(table: str) -> tuple[Column, ...]:
    uuids = set(schemas.UUID_COLUMNS[table])
    return tuple(
        typed_value(_field(i), name, dtype, name in uuids).alias(name)
        for i, (name, dtype) in enumerate(schemas.COLUMNS[table])
    )


@lru_cache(maxsize=None)
def _violations_by_kind() -> Column:
    by_kind = F.when(F.lit(False), F.lit(None))
    for table in schemas.TABLES:
        by_kind = by_kind.when(F.col("file_kind") == table, violations(table))
    return F.coalesce(by_kind, F.array(_violation(FIELD_COUNT, "*")))


def checked(records: DataFrame) -> DataFrame:
    """Records of all kinds with ``_violations``, chosen by each record's kind, in one pass."""
    return records.withColumn("_violations", _violations_by_kind())


def accepted_checked(checked_records: DataFrame, table: str) -> DataFrame:
    """Typed rows of already checked records of ``table`` that break no rule."""
    return (
        checked_records.where((F.col("file_kind") == table) & (F.size("_violations") == 0))
        .select(*typed_columns(table), *DELIVERY_COLUMNS)
    )


def accepted(records: DataFrame, table: str) -> DataFrame:
    """Typed rows of the records of ``table`` that break no rule."""
    of_kind = records.where(F.col("file_kind") == table).withColumn("_violations", violations(table))
    return accepted_checked(of_kind, table)


def quarantine_checked(checked_records: DataFrame) -> DataFrame:
    """One row per rejected record with the first rule it breaks and its raw text."""
    first = F.col("_violations")[0]
    return checked_records.where(F.size("_violations") > 0).select(
        "file_name",
        "received_at",
        "file_kind",
        "record_number",
        first["rule"].alias("reason"),
        first["column_name"].alias("column_name"),
        "raw_record",
    )


def quarantine(records: DataFrame) -> DataFrame:
    return quarantine_checked(checked(records))


def violation_counts(records: DataFrame) -> DataFrame:
    """Records affected per (file_kind, column_name, rule); absent combinations left out."""
    return (
        checked(records)
        .select("file_kind", F.explode("_violations").alias("v"))
        .groupBy("file_kind", F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violation_count"))
    )


def record_outcomes(checked_records: DataFrame) -> DataFrame:
    """Accepted and rejected record counts per delivery, from checked records."""
    return (
        checked_records
        .groupBy("file_name", "received_at")
        .agg(
            F.count_if(F.size("_violations") == 0).alias("records_accepted"),
            F.count_if(F.size("_violations") > 0).alias("records_rejected"),
        )
    )
