"""Readmissions, medications taken together, shared diagnoses and the history of encounters, on worked-out rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from carepulse.operators.diagnoses import diagnosis_cooccurrence
from carepulse.operators.medications import patient_medication_overlap
from carepulse.operators.readmissions import inpatient_readmissions

from conftest import assert_same_rows

UTC = dt.timezone.utc
PATIENT = "aaaaaaaa-0000-4000-8000-00000000000{}"
ENCOUNTER = "eeeeeeee-0000-4000-8000-00000000000{}"


def day(n: float) -> dt.datetime:
    return dt.datetime(2019, 12, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_copies_and_versions_of_a_stay_are_not_its_readmission(spark):
    stays = [  # encounter, start, stop
        (1, 0, 5), (1, 0, 5), (1, 6, 8), (2, 8, 8), (3, 8, 50), (4, 90, 91), (4, 95, 95)]
    rows = [(ENCOUNTER.format(e).upper() if i % 2 else ENCOUNTER.format(e), PATIENT.format(1), " Inpatient", day(a), day(b))
            for i, (e, a, b) in enumerate(stays)]
    rows += [(ENCOUNTER.format(9), PATIENT.format(2), "inpatient", day(0), day(1)), (ENCOUNTER.format(8), PATIENT.format(1), "wellness", day(5), day(5)),
             (ENCOUNTER.format(7), PATIENT.format(1), "inpatient", day(7), None), (None, PATIENT.format(1), "inpatient", day(7), day(7))]
    table = spark.createDataFrame(rows, "id string, patient_id string, encounter_class string, start_time timestamp, stop_time timestamp")
    got = [(int(r.encounter_id[-1]), r.start_time, r.stop_time, r.days_to_readmission, r.readmitted) for r in inpatient_readmissions(table).collect()]
    spans = [*stays, (9, 0, 1)]
    expected = []
    for i, (e, a, b) in enumerate(spans):
        later = [x - b for j, (f, x, _) in enumerate(spans) if f != e and x >= b and (i < 7) == (j < 7)]
        expected.append((e, day(a).replace(tzinfo=None), day(b).replace(tzinfo=None), float(min(later)) if later else None, bool(later) and min(later) <= 30))
    assert_same_rows(got, expected)
    assert inpatient_readmissions(table.limit(0)).count() == 0


def test_medications_at_one_moment_match_a_count_at_every_moment(spark):
    pick = random.Random(3)
    courses = []
    for _ in range(400):
        start = pick.randrange(0, 900, 3)
        stop = pick.choice([None, start + pick.randrange(1, 60), start + pick.randrange(1, 900), start, start - 1])
        courses.append((pick.randrange(4), f"c{pick.randrange(12)}", start, stop))
    rows = [(PATIENT.format(p), c, day(a), None if b is None else day(b)) for p, c, a, b in courses]
    rows += [(None, "c1", day(0), None), (PATIENT.format(0), None, day(0), None), (PATIENT.format(0), "c1", None, None)]
    table = spark.createDataFrame(rows, "patient_id string, code string, start_time timestamp, stop_time timestamp")
    expected = []
    for p in range(4):
        own = [(c, a, b) for q, c, a, b in courses if q == p and (b is None or b > a)]
        active = lambda t: len({c for c, a, b in own if a <= t and (b is None or b > t)})
        most, first = max((active(a), -a) for _, a, _ in own)
        expected.append((PATIENT.format(p), len(own), most, day(-first).replace(tzinfo=None)))
    assert_same_rows(patient_medication_overlap(table).collect(), expected)
    again = patient_medication_overlap(table.unionByName(table)).drop("course_count")
    assert_same_rows(again.collect(), [(p, n, t) for p, _, n, t in expected])
    assert patient_medication_overlap(table.limit(0)).count() == 0


def test_diagnosis_pairs_do_not_depend_on_how_claims_are_split(spark):
    pick = random.Random(5)
    claims = [(PATIENT.format(pick.randrange(9)), pick.choices(["a", "b", "c", "é", "", None], k=pick.randrange(4))) for _ in range(40)]
    claims += [(PATIENT.format(1), None), ("no id", ["a", "b"]), (None, ["a", "b"])]
    sets = {}
    for patient, codes in claims[:-2]:
        sets.setdefault(patient, set()).update(c for c in codes or () if c)
    sets = [s for s in sets.values() if s]
    expected = []
    for a, b in itertools.combinations("abcé", 2):
        both, one, other = (sum(x <= s for s in sets) for x in ({a, b}, {a}, {b}))
        if both:
            expected.append((a, b, both, one, other, both * len(sets) / (one * other)))
    schema = "patient_id string, diagnoses array<string>"
    assert_same_rows(diagnosis_cooccurrence(spark.createDataFrame(claims, schema)).collect(), expected)
    split = [(patient, [code]) for patient, codes in claims for code in codes or ()] * 2
    assert_same_rows(diagnosis_cooccurrence(spark.createDataFrame(split, schema)).collect(), expected)
