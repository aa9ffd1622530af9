"""Full refresh, the catalog view, the five-report run and the CSV export round trip."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepulse.functions.keys import packed_key, unpacked_key
from carepulse.operators import model


def _field(value) -> str:
    """One CSV field as the export rules state it."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc) if value.tzinfo else value
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += ("." + f"{value.microsecond:06d}").rstrip("0")
        return text + "+00"
    if isinstance(value, dt.date):
        return value.isoformat()
    text = str(value)
    if text == "" or re.search(r'[,"\r\n]', text) or text != text.strip():
        return '"' + text.replace('"', '""') + '"'
    return text


# Made-up keys in normal form: UUIDs, and texts that are none, some as long as a packed or an unpacked UUID.
KEYS = ["00000000-0000-4000-8000-00000000000a", "ffffffff-ffff-4fff-bfff-ffffffffffff", "", "é-1", "sixteen letters!", "other than a uuid:",
        "g0000000-0000-4000-8000-00000000000a", None]


def test_packed_keys_are_told_apart_and_restored(spark):
    rows = spark.createDataFrame([(k,) for k in KEYS], "key string").select("key", packed_key(F.col("key")).alias("packed"))
    found = rows.select("key", "packed", unpacked_key(F.col("packed")).alias("again")).collect()
    assert [r["again"] for r in found] == KEYS
    assert len({None if r["packed"] is None else bytes(r["packed"]) for r in found}) == len(KEYS)
    assert [len(r["packed"]) for r in found[:2]] == [16, 16]
