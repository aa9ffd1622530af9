"""Declared schemas of the four source tables.

Columns are listed in file order: delivered CSV files bind fields by position in
exactly this order. ``REQUIRED`` lists the NOT NULL columns, ``UUID_COLUMNS`` the
key columns held as validated, lower-case, hyphenated UUID text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
DIM_MONEY = T.DecimalType(16, 2)
COORD = T.DecimalType(10, 7)
QOLS = T.DecimalType(12, 6)

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_I = T.IntegerType()

PATIENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _S),
    ("birthdate", _D),
    ("deathdate", _D),
    ("ssn", _S),
    ("drivers", _S),
    ("passport", _S),
    ("prefix", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("suffix", _S),
    ("maiden", _S),
    ("marital", _S),
    ("race", _S),
    ("ethnicity", _S),
    ("gender", _S),
    ("birthplace", _S),
    ("address", _S),
    ("city", _S),
    ("state", _S),
    ("county", _S),
    ("zip", _S),
    ("lat", COORD),
    ("lon", COORD),
    ("healthcare_expenses", MONEY),
    ("healthcare_coverage", MONEY),
]

ORGANIZATION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _S),
    ("name", _S),
    ("address", _S),
    ("city", _S),
    ("state", _S),
    ("zip", _S),
    ("lat", COORD),
    ("lon", COORD),
    ("phone", _S),
    ("revenue", DIM_MONEY),
    ("utilization", _I),
]

PAYER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _S),
    ("name", _S),
    ("address", _S),
    ("city", _S),
    ("state_headquartered", _S),
    ("zip", _S),
    ("phone", _S),
    ("amount_covered", DIM_MONEY),
    ("amount_uncovered", DIM_MONEY),
    ("revenue", DIM_MONEY),
    ("covered_encounters", _I),
    ("uncovered_encounters", _I),
    ("covered_medications", _I),
    ("uncovered_medications", _I),
    ("covered_procedures", _I),
    ("uncovered_procedures", _I),
    ("covered_immunizations", _I),
    ("uncovered_immunizations", _I),
    ("unique_customers", _I),
    ("qols_avg", QOLS),
    ("member_months", _I),
]

ENCOUNTER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _S),
    ("start_time", _TS),
    ("stop_time", _TS),
    ("patient_id", _S),
    ("organization_id", _S),
    ("provider_id", _S),
    ("payer_id", _S),
    ("encounter_class", _S),
    ("code", _S),
    ("description", _S),
    ("base_encounter_cost", MONEY),
    ("total_claim_cost", MONEY),
    ("payer_coverage", MONEY),
    ("reason_code", _S),
    ("reason_description", _S),
]

COLUMNS = {
    "patients": PATIENT_COLUMNS,
    "organizations": ORGANIZATION_COLUMNS,
    "payers": PAYER_COLUMNS,
    "encounters": ENCOUNTER_COLUMNS,
}

# NOT NULL columns of each table, in file order.
REQUIRED = {
    "patients": ["id", "birthdate"],
    "organizations": ["id", "name"],
    "payers": ["id", "name"],
    "encounters": ["id", "start_time", "patient_id"],
}

# Columns holding UUID text, in file order.
UUID_COLUMNS = {
    "patients": ["id"],
    "organizations": ["id"],
    "payers": ["id"],
    "encounters": ["id", "patient_id", "organization_id", "provider_id", "payer_id"],
}

TABLES = ("encounters", "organizations", "patients", "payers")


def struct_type(table: str) -> T.StructType:
    """The Spark schema of one of the four tables."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [name for name, _ in COLUMNS[table]]
