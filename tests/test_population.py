"""Episodes of care, time lived and de-identified encounters on worked-out rows."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

from carepulse.operators import deidentify
from carepulse.operators.cube import encounter_cube
from carepulse.operators.episodes import care_episodes
from carepulse.operators.population import person_days, population_utilization
from carepulse.plans import reports
from pyspark.sql import functions as F

from conftest import assert_same_rows, sample

UTC = dt.timezone.utc
PATIENT = "aaaaaaaa-0000-4000-8000-0000000000{:02}"
VISIT = "patient_id string, start_time timestamp, organization_id string, total_claim_cost decimal(14,2)"


def test_an_episode_ends_only_after_more_than_the_quiet_days(spark):
    start, month, tick = dt.datetime(2018, 12, 5, tzinfo=UTC), dt.timedelta(30), dt.timedelta(microseconds=1)
    times = [start, start + month, start + 2 * month, start + 3 * month + tick, start + 30 * month, start + 30 * month]
    rows = [(PATIENT.format(1).upper(), t, f"o{i % 2}", None if i == 3 else Decimal(i)) for i, t in enumerate(times)]
    table = spark.createDataFrame([*rows, (None, start, "o", Decimal(1)), ("no id", start, "o", Decimal(1)), (PATIENT.format(1), None, "o", Decimal(1))], VISIT)
    bare = lambda t: t.replace(tzinfo=None)
    expected = [(PATIENT.format(1), 1, bare(times[0]), bare(times[2]), 3, 2, 3), (PATIENT.format(1), 2, bare(times[3]), bare(times[3]), 1, 1, None),
                (PATIENT.format(1), 3, bare(times[4]), bare(times[5]), 2, 2, 9)]
    assert_same_rows(care_episodes(table).collect(), [(*r[:6], None if r[6] is None else float(r[6])) for r in expected])
    bounds = ["patient_id", "episode_number", "first_start_time", "last_start_time"]
    assert_same_rows(care_episodes(table.unionByName(table)).select(bounds).collect(), [r[:4] for r in expected])
    assert care_episodes(table.limit(0)).count() == 0


def test_days_lived_match_a_count_of_every_day(spark):
    pick = random.Random(2)
    day = lambda: dt.date(1900, 1, 1) + dt.timedelta(pick.randrange(44_000))
    people = [(day(), pick.choice([None, day()])) for _ in range(40)]
    people += [(dt.date(2000, 2, 29), None), (dt.date(2004, 2, 29), dt.date(2004, 2, 29)), (None, day()), (dt.date(2019, 12, 31), None)]
    expected = collections.Counter()
    for n in range((dt.date(2020, 12, 31) - dt.date(2013, 1, 1)).days + 1):
        today = dt.date(2013, 1, 1) + dt.timedelta(n)
        for born, died in people:
            if born and born <= today and (died is None or today <= died):
                age = today.year - born.year - ((today.month, today.day) < (born.month, born.day))
                expected[today.year, "90+" if age >= 90 else f"{age // 10 * 10}-{age // 10 * 10 + 9}"] += 1
    table = spark.createDataFrame(people, "birthdate date, deathdate date")
    assert_same_rows(person_days(table, F.lit(2013), F.lit(2020)).collect(), [(*k, n) for k, n in expected.items()])


def test_reports_on_no_encounters(spark):
    folder = sample("sf0.001")
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("encounters", "patients", "organizations", "payers")}
    none = tables["encounters"].limit(0)
    assert_same_rows(encounter_cube(none, tables["organizations"], tables["payers"]).collect(), [("", None, None, None, None, 0, 0, None, None)])
    assert population_utilization(tables["patients"], none).count() == 0


def test_released_traits_follow_the_groups_step_by_step(spark):
    pick = random.Random(4)
    traits = lambda: (pick.choice("MF"), pick.choice(["white", "black", None]), pick.choice(["x", "y"]), pick.choices(["MA", "NY", None], [8, 1, 1])[0],
                      pick.choice([1950, 1960]))
    people = {PATIENT.format(i): traits() for i in range(99)}
    expected, left = {}, dict(people)
    for hide in (lambda g, r, e, s, d: (g, r, e, s, d), lambda g, r, e, s, d: (g, r, e, "*", d), lambda g, r, e, s, d: (g, "*", "*", "*", d)):
        sizes = collections.Counter(hide(*t) for t in left.values())
        expected |= {p: hide(*t) for p, t in left.items() if sizes[hide(*t)] >= 5}
        left = {p: t for p, t in left.items() if p not in expected}
    patients = spark.createDataFrame([(p.upper(), *t[:4], dt.date(t[4] + 7, 1, 1)) for p, t in people.items()] + [("unseen", "M", "white", "x", "MA", None)],
                                     "id string, gender string, race string, ethnicity string, state string, birthdate date")
    encounters = spark.createDataFrame([(p,) for p in people] * 2, "patient_id string")
    got = deidentify.released_patients(patients, encounters, smallest=5).collect()
    assert {r.patient_id: tuple(r)[2:] for r in got} == expected
    assert len({r.patient_key for r in got}) == len(got) and {"*"} & {v for t in expected.values() for v in t}


def test_no_released_patient_stands_out(spark):
    rows = reports.deidentified_encounters(spark, sample("sf0.01"))
    groups = rows.groupBy(*deidentify.TRAITS).agg(F.count_distinct("patient_key").alias("n")).collect()
    assert groups and min(g.n for g in groups) >= deidentify.SMALLEST_GROUP


def test_the_cube_counts_patients_without_copying_encounters(spark):
    found = reports.encounter_cube(spark, sample("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "patient_id" in line]
