"""Use of care by the whole population, people without encounters included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import uuid_key
from carepulse.functions.money import REPORT_MONEY
from carepulse.functions.timefn import age_years
from carepulse.operators.kpis import age_band
from carepulse.operators.model import dimension_lookup


def _birthday(birthdate: Column, year: Column) -> Column:
    """The day in ``year`` on which a person turns older; 1 March for 29 February in common years."""
    return F.date_add(F.make_date(year, F.month(birthdate), F.lit(1)), F.dayofmonth(birthdate) - 1)


def person_days(patients: DataFrame, first_year: Column, last_year: Column) -> DataFrame:
    """Days lived by all patients per calendar year and age band.

    People with the same dates are counted together. A year has at most two
    ages, one before the birthday and one from it on.
    """
    lives = patients.where("birthdate IS NOT NULL AND (deathdate IS NULL OR deathdate >= birthdate)").groupBy(
        "birthdate", "deathdate").agg(F.count("*").alias("people")).select("*", first_year.alias("first"), last_year.alias("last")).where("first IS NOT NULL")
    lives = lives.withColumn("first", F.greatest("first", F.year("birthdate"))).withColumn(
        "last", F.least("last", F.year("deathdate"))).where("first <= last")
    years = lives.withColumn("encounter_year", F.explode(F.sequence("first", "last")))
    year, birth = F.col("encounter_year"), F.col("birthdate")
    new_year, birthday = F.make_date(year, F.lit(1), F.lit(1)), _birthday(birth, year)
    next_year = F.make_date(year + 1, F.lit(1), F.lit(1))
    age = year - F.year(birth)
    parts = F.array(
        F.struct((age - 1).alias("age"), new_year.alias("start"), birthday.alias("end")),
        F.struct(age.alias("age"), birthday.alias("start"), next_year.alias("end")))
    lived = F.datediff(F.least("part.end", F.date_add("deathdate", 1)), F.greatest("part.start", "birthdate"))
    return years.select("encounter_year", "birthdate", "deathdate", "people", F.explode(parts).alias("part")).select(
        "encounter_year", age_band(F.col("part.age")).alias("age_band"), "people", lived.alias("days")).where("days > 0").groupBy(
        "encounter_year", "age_band").agg(F.sum(F.col("people") * F.col("days")).alias("person_days"))


def population_utilization(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Encounters and claim cost per time lived, by calendar year and age band.

    Encounters count if their patient lived on the day they started. Years run
    from the first to the last start of any encounter.
    """
    span = encounters.agg(F.struct(F.year(F.min("start_time")).alias("first"), F.year(F.max("start_time")).alias("last"))).scalar()
    days = person_days(patients, span["first"], span["last"])
    lives = dimension_lookup(patients, ["birthdate", "deathdate"], "_patient", "patients")
    day = F.to_date("start_time")
    visits = encounters.select(uuid_key(F.col("patient_id")).alias("_patient"), "start_time", "total_claim_cost").join(lives, "_patient").where(
        (day >= F.col("birthdate")) & (F.col("deathdate").isNull() | (day <= F.col("deathdate")))).groupBy(
        F.year("start_time").alias("encounter_year"), age_band(age_years(F.col("birthdate"), F.col("start_time"))).alias("age_band")).agg(
        F.count("*").alias("visits"), F.sum("total_claim_cost").alias("cost"))
    count, cost = F.coalesce("visits", F.lit(0)), F.coalesce("cost", F.lit(0)).cast(REPORT_MONEY)
    return days.join(visits, ["encounter_year", "age_band"], "left").select(
        "encounter_year", "age_band", "person_days", count.alias("encounter_count"), cost.alias("total_claim_cost"),
        (count * 365_250 / F.col("person_days")).alias("encounters_per_1000_person_years"),
        (cost.cast("double") * 365.25 / F.col("person_days")).alias("claim_cost_per_person_year"))
