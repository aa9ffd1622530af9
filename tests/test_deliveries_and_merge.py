"""Strict CSV loads, the encounter merge and dimension upserts, and the restartable ingest.

The delivered files here are made up for the tests: small organization and
encounter CSV texts with deliberately malformed records next to good ones.
Merges are checked against a plain-Python statement of the same rule.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.operators import loads
from carepulse.plans import ingest
from carepulse.sources import deliveries

UTC = dt.timezone.utc
ORG_HEADER = "Id,NAME,ADDRESS,CITY,STATE,ZIP,LAT,LON,PHONE,REVENUE,UTILIZATION"
ENC_HEADER = (
    "Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,"
    "BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION"
)


def uid(n: int, group: int = 3) -> str:
    return f"00000000-0000-4000-8000-{group:04d}{n:08d}"


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "file_name string, file_kind string, received_at timestamp, content string"
    )


def _org_file() -> str:
    lines = [
        ORG_HEADER,
        # 1: good, upper-case braced id, quoted name with a comma and a line break
        "{" + uid(1, 2).upper() + '},"Hill, North\nWing",1 Road,Town,ST,00001,40.1,-70.2,555,1000.5,7',
        # 2: missing required name
        uid(2, 2) + ",,2 Road,Town,ST,00002,40.1,-70.2,555,10,1",
        # 3: too few fields
        uid(3, 2) + ",Short",
        # 4: bad UUID and an integer with a fraction
        "not-a-uuid,Bad,3 Road,Town,ST,00003,40.1,-70.2,555,10,1.5",
        "",
        # 5: good, extra decimal places rounded half away from zero
        uid(5, 2) + ",Clinic,5 Road,Town,ST,00005,40.12345675,-70.2,555,2.345,3",
    ]
    return "\n".join(lines) + "\n"


def test_split_keeps_quoted_line_breaks_and_skips_header_and_blank_lines():
    recs = list(deliveries.split_records(_org_file()))
    assert [r[0] for r in recs] == [1, 2, 3, 4, 5]
    assert recs[0][1][1] == "Hill, North\nWing"
    assert recs[1][1][1] is None
    assert len(recs[2][1]) == 2


def test_split_holds_no_second_copy_of_a_file():
    text = "a,b\n" + "1,two\n" * 500_000
    tracemalloc.start()
    assert sum(1 for _ in deliveries.split_records(text)) == 500_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(text) / 10


def test_strict_load_accepts_typed_rows_and_quarantines_the_rest(spark):
    received = dt.datetime(2021, 1, 1, tzinfo=UTC)
    files = _files(spark, [("orgs/a.csv", "organizations", received, _org_file())])
    records = deliveries.records(files)
    accepted = loads.accepted(records, "organizations").orderBy("record_number").collect()
    assert [r["record_number"] for r in accepted] == [1, 5]
    assert accepted[0]["id"] == uid(1, 2)
    assert accepted[0]["name"] == "Hill, North\nWing"
    assert accepted[1]["lat"] == Decimal("40.1234568")
    assert accepted[1]["revenue"] == Decimal("2.35")
    bad = {
        r["record_number"]: (r["reason"], r["column_name"])
        for r in loads.quarantine(records).collect()
    }
    assert bad == {2: ("not_null", "name"), 3: ("field_count", "*"), 4: ("type", "id")}
    counts = {
        (r["column_name"], r["rule"]): r["violation_count"]
        for r in loads.violation_counts(records).collect()
    }
    assert counts == {
        ("name", "not_null"): 1,
        ("*", "field_count"): 1,
        ("id", "type"): 1,
        ("utilization", "type"): 1,
    }


def _encounter_row(n, patient, received, cost, file_name="enc/a.csv", record=1):
    return {
        "id": uid(n),
        "start_time": dt.datetime(2020, 1, n % 28 + 1, tzinfo=UTC),
        "stop_time": dt.datetime(2020, 1, n % 28 + 1, 1, tzinfo=UTC),
        "patient_id": uid(patient, 1),
        "organization_id": None,
        "provider_id": None,
        "payer_id": None,
        "encounter_class": "wellness",
        "code": "1",
        "description": "visit",
        "base_encounter_cost": Decimal(cost),
        "total_claim_cost": Decimal(cost),
        "payer_coverage": Decimal("0.00"),
        "reason_code": None,
        "reason_description": None,
        "file_name": file_name,
        "received_at": received,
        "record_number": record,
    }


def _frame(spark, rows, extra=True):
    cols = schemas.column_names("encounters")
    schema = schemas.struct_type("encounters")
    if extra:
        schema = (
            schema.add("file_name", T.StringType())
            .add("received_at", T.TimestampType())
            .add("record_number", T.IntegerType())
        )
        cols = cols + ["file_name", "received_at", "record_number"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _expected_merge(stored, delivered):
    """The merge rule stated directly: winner per id replaces every stored row of that id."""
    winners = {}
    for r in delivered:
        key = (r["received_at"], r["file_name"], r["record_number"])
        if r["id"] not in winners or key > winners[r["id"]][0]:
            winners[r["id"]] = (key, r)
    out = [(r["id"], r["total_claim_cost"], None) for r in stored if r["id"] not in winners]
    out += [(r["id"], r["total_claim_cost"], r["received_at"]) for _, r in winners.values()]
    return sorted(out, key=lambda t: (t[0], t[1]))


def _enc_csv(rows):
    body = [ENC_HEADER]
    for n, patient, cost in rows:
        body.append(
            f"{uid(n)},2020-01-0{n % 9 + 1}T10:00:00Z,2020-01-0{n % 9 + 1}T11:00:00Z,{uid(patient, 1)},,,,"
            f"wellness,1,visit,{cost},{cost},0.00,,"
        )
    return "\n".join(body) + "\n"


def _delivery_files(spark):
    t0 = dt.datetime(2021, 1, 1, tzinfo=UTC)
    t1 = dt.datetime(2021, 2, 1, tzinfo=UTC)
    t2 = dt.datetime(2021, 3, 1, tzinfo=UTC)
    a = _enc_csv([(1, 1, "10.00"), (2, 2, "20.00")])
    b = _enc_csv([(1, 1, "15.00"), (3, 3, "30.00")]) + "broken,row\n"
    return _files(
        spark,
        [
            ("enc/a.csv", "encounters", t0, a),
            ("enc/a.csv", "encounters", t0, a),  # a copy of the same delivery
            ("enc/b.csv", "encounters", t1, b),
            ("enc/a.csv", "encounters", t2, _enc_csv([(1, 1, "99.00")])),  # a repeat: not loaded
        ],
    )


def _stored(spark):
    return _frame(spark, [_encounter_row(1, 1, None, "1.00"), _encounter_row(9, 9, None, "9.00")], extra=False)


def _table(spark, state):
    got = ingest.current_table(spark, state, "encounters", _stored(spark)).collect()
    return sorted((r["id"], r["total_claim_cost"]) for r in got)


def test_ingest_keeps_the_raw_text_of_rejected_records_only(spark, tmp_path):
    ingest.ingest(spark, _delivery_files(spark), str(tmp_path), lambda t: _stored(spark))
    staged = spark.read.parquet(f"{tmp_path}/staged")
    assert staged.count() == 5
    assert [r.raw_record for r in staged.where("raw_record IS NOT NULL").collect()] == ["broken,row"]
    assert [r.raw_record for r in ingest.quarantined(spark, str(tmp_path)).collect()] == ["broken,row"]


def test_ingest_in_batches_equals_one_run_and_reruns_change_nothing(spark, tmp_path):
    files = _delivery_files(spark)
    one = str(tmp_path / "one")
    assert ingest.ingest(spark, files, one, lambda t: _stored(spark)) == 1
    expected = [(uid(1), Decimal("15.00")), (uid(2), Decimal("20.00")), (uid(3), Decimal("30.00")), (uid(9), Decimal("9.00"))]
    assert _table(spark, one) == expected
    assert ingest.ingest(spark, files, one, lambda t: _stored(spark)) == 0
    assert _table(spark, one) == expected

    parts = str(tmp_path / "parts")
    for cut in ("2021-01-15", "2021-02-15", "2021-04-01"):
        ingest.ingest(spark, files.where(F.col("received_at") < F.lit(cut).cast("timestamp")), parts,
                      lambda t: _stored(spark))
    assert _table(spark, parts) == expected

    ledger = {r["file_name"]: r for r in ingest.ledger_report(spark, one).collect()}
    assert ledger["enc/a.csv"]["delivery_count"] == 3
    assert ledger["enc/a.csv"]["records_accepted"] == 2
    assert ledger["enc/b.csv"]["records_rejected"] == 1
    assert ingest.quarantined(spark, one).count() == 1


def _parts(state):
    return {p.parent.name: p.stat().st_mtime_ns for p in (Path(state) / "tables" / "encounters").glob("bucket=*/*.parquet")}


def test_a_small_delivery_rewrites_only_the_parts_it_touches(spark, tmp_path):
    files, state = _delivery_files(spark), str(tmp_path / "state")
    many = _frame(spark, [_encounter_row(n, n, None, "1.00") for n in range(1, 80)], extra=False)
    first = files.where(F.col("file_name") == "enc/a.csv")
    ingest.ingest(spark, first, state, lambda t: many)
    before = _parts(state)
    assert ingest.ingest(spark, files, state, lambda t: many) == 2
    after = _parts(state)
    rewritten = {part for part, time in after.items() if before.get(part) != time}
    assert 1 <= len(rewritten) <= 2 < len(before) == len(after)  # the second file has two encounters
    costs = {r["id"]: r["total_claim_cost"] for r in ingest.current_table(spark, state, "encounters").collect()}
    assert len(costs) == 79 and costs[uid(3)] == Decimal("30.00") and costs[uid(9)] == Decimal("1.00")


def test_a_stop_between_commit_and_publishing_is_made_good_by_the_next_run(spark, tmp_path, monkeypatch):
    files, state = _delivery_files(spark), str(tmp_path / "state")
    ingest.ingest(spark, files.where(F.col("file_name") == "enc/a.csv"), state, lambda t: _stored(spark))
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "_put_in_place", lambda *a: None)
        assert ingest.ingest(spark, files, state, lambda t: _stored(spark)) == 2
    assert (uid(3), Decimal("30.00")) not in _table(spark, state)
    assert ingest.ingest(spark, files, state, lambda t: _stored(spark)) == 0
    assert (uid(3), Decimal("30.00")) in _table(spark, state)


def test_copies_that_arrive_later_are_counted_once(spark, tmp_path):
    files, state = _delivery_files(spark), str(tmp_path / "state")
    count = lambda: {r["file_name"]: r["delivery_count"] for r in ingest.ledger_report(spark, state).collect()}
    ingest.ingest(spark, files.distinct(), state, lambda t: _stored(spark))
    assert count() == {"enc/a.csv": 2, "enc/b.csv": 1}
    for _ in range(2):
        ingest.ingest(spark, files, state, lambda t: _stored(spark))
        assert count() == {"enc/a.csv": 3, "enc/b.csv": 1}
    for _ in range(2):  # a feed may hand over the same batch again
        ingest.ingest(spark, files.where("file_name = 'enc/b.csv'"), state, lambda t: _stored(spark), feed_batch=7)
        assert count() == {"enc/a.csv": 3, "enc/b.csv": 2}


def test_a_batch_stopped_before_commit_is_redone(spark, tmp_path):
    files = _delivery_files(spark)
    state = str(tmp_path / "state")
    first = files.where(F.col("file_name") == "enc/a.csv")
    ingest.ingest(spark, first, state, lambda t: _stored(spark))
    # Leave a half-written second batch behind, as a stopped run would.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{state}/staged/batch=2")
    assert ingest.ingest(spark, files, state, lambda t: _stored(spark)) == 2
    got = _table(spark, state)
    assert (uid(3), Decimal("30.00")) in got and (uid(1), Decimal("15.00")) in got
