"""Each job with reference SQL returns the same rows as that SQL on DuckDB.

The SQL files beside the jobs state what each job computes; they are run here
over the same Parquet tables, on the clean samples and on the small sample
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from carepulse.plans import reports
from carepulse.plans.oracles import reference_sql

from conftest import assert_same_rows, data_root, duck_for

SQL = reference_sql()


def _folders():
    out = ["sf0.001", "sf0.01"]
    if (data_root().parent / "odd").exists() or (data_root() / "odd").exists():
        out.append("odd")
    return out


def _folder_path(name: str) -> str:
    direct = data_root() / name
    if direct.exists():
        return str(direct)
    return str(data_root().parent / name)


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = _folder_path(folder)
    job = getattr(reports, name)
    df = job(spark, path)
    expected = duck_for(path).execute(SQL[name])
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def test_every_sql_file_names_a_job():
    for name in SQL:
        assert callable(getattr(reports, name, None)), name
    assert Path(reports.__file__).exists()
