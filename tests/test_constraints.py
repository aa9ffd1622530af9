"""Loads enforce their constraints, keep their rejects, and round percentages once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.functions.money import percent
from carepulse.operators import quality
from carepulse.sources.deliveries import split_records

UUID = "0000000{}-0000-0000-0000-000000000000"


def _write(spark, folder, patients=(1, 2), start=dt.datetime(2020, 1, 1)):
    """Small valid tables: two patients unless given otherwise, one row in each other table."""
    rows = {
        "patients": [{"id": UUID.format(i), "birthdate": dt.date(1990, 1, 1)} for i in patients],
        "organizations": [{"id": UUID.format(3), "name": "Clinic"}],
        "payers": [{"id": UUID.format(4), "name": "Insurer"}],
        "encounters": [{"id": UUID.format(5), "start_time": start, "patient_id": UUID.format(1)}],
    }
    for table, columns in schemas.COLUMNS.items():
        if table in rows:
            schema = T.StructType([T.StructField(n, t) for n, t in columns])
            values = [tuple(r.get(n) for n, _ in columns) for r in rows[table]]
            spark.createDataFrame(values, schema).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_long_quoted_field_keeps_its_record_and_numbers():
    long = "x" * 200_000 + "\n" + "y" * 10
    found = list(split_records(f'h1,h2\n1,"{long}"\n2,b\n'))
    assert [(n, fields) for n, fields, _ in found] == [(1, ["1", long]), (2, ["2", "b"])]


def test_percent_is_rounded_once(spark):
    rows = [("1234499999.96", "10000000000.00", "12.34"), ("1", "8", "12.50"), ("-0.01", "80", "-0.01"), ("1", "0", None),
            (None, "1", None), ("1", "-3", "-33.33"), ("0", "5", "0.00")]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(
        percent(F.col("a").cast("decimal(24,2)"), F.col("b").cast("decimal(24,2)")).alias("got"), "c")
    assert all(r.got == (None if r.c is None else Decimal(r.c)) for r in df.collect())


def test_keys_are_counted_before_they_are_matched(spark):
    """Unmatched keys count once per encounter row, though only one row per key is moved to be matched."""
    keys = [("p1", "o1", "y1"), ("P1 ", "o1", None), ("p2", "o2", "y2"), ("p2", None, "y2"), (None, "o2", "y1")]
    encounters = spark.createDataFrame(
        [(f"e{i % 4}", *row) for i, row in enumerate(keys)], "id string, patient_id string, organization_id string, payer_id string").selectExpr(
        "*", "timestamp'2020-01-02' AS start_time", "timestamp'2020-01-01' AS stop_time", "-1.0 AS base_encounter_cost",
        "1.0 AS total_claim_cost", "2.0 AS payer_coverage")
    dimension = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    checks = quality.quality_checks(encounters, dimension("p1"), dimension("O1", "o1"), dimension("y1"))
    assert {row.check_name: row.issue_count for row in checks.collect()} == {
        quality.DUPLICATE_IDS: 1, quality.MISSING_KEYS: 1, quality.UNMATCHED_PATIENTS: 3, quality.UNMATCHED_ORGANIZATIONS: 2,
        quality.UNMATCHED_PAYERS: 2, quality.NEGATIVE_COSTS: 5, quality.COVERAGE_EXCEEDS_CLAIM: 5, quality.STOP_BEFORE_START: 5}
    nodes = [line.lstrip(" :+-") for line in checks._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    matched = [next(n for n in nodes[i + 1:] if not n.startswith(("Project", "Filter"))) for i, node in enumerate(nodes) if node.startswith("Join")]
    assert len(matched) == 3 and all(node.startswith("Aggregate") for node in matched)
