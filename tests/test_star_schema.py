"""Every fact row points at exactly one member of each dimension."""

from __future__ import annotations

import pytest

from carepulse.plans import star

from conftest import duck_for, sample

HEX = "translate(lower(trim({})), '{{}}-', '')"


def test_every_fact_row_has_one_member_per_dimension(spark, tmp_path):
    folder, out = sample("sf0.001"), str(tmp_path / "star")
    rows = {(r.fact_table, r.dimension_table): tuple(r)[2:] for r in star.conformed_star_schema(spark, folder, out).collect()}
    assert len(rows) == 9
    con = duck_for(folder)
    for (fact, dimension), found in rows.items():
        column = HEX.format("f." + star.FACTS[fact][dimension])
        expected = con.execute(
            f"SELECT count(*), count(d.id), count(*) - count(d.id), count(DISTINCT d.id) FROM {fact} f LEFT JOIN {dimension} d "
            f"ON {column} = {HEX.format('d.id')} AND regexp_full_match({column}, '[0-9a-f]{{32}}')").fetchone()
        assert found == expected, (fact, dimension)
    for name, key in star.DIMENSIONS.items():
        members = spark.read.parquet(f"{out}/dimensions/{name}")
        assert members.select(key).distinct().count() == members.count() == con.execute(f"SELECT count(*) + 1 FROM {name}").fetchone()[0]
        assert members.where(f"{key} = {star.UNKNOWN_KEY}").first().id == star.UNKNOWN
