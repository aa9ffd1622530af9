"""Reference SQL for DuckDB, one file per query, stating what a job returns.

Each ``sql/<query>.sql`` file reads the tables as views under their own names
(``encounters``, ``patients``, ``organizations``, ``payers``). The tests run
the file on DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("carepulse.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
