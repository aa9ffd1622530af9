"""The expected-cost model scores every encounter and beats the mean on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.plans import reports

from conftest import sample


def test_model_scores_every_row_and_generalizes(spark):
    folder = sample("sf0.01")
    scored = reports.expected_claim_cost_model(spark, folder)
    encounters = spark.read.parquet(f"{folder}/encounters.parquet").count()
    assert scored.count() == encounters
    stats = {
        r["in_training"]: r
        for r in scored.where(F.col("total_claim_cost").isNotNull())
        .groupBy("in_training")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.col("deviation") ** 2)).alias("rmse"),
            F.stddev_pop("total_claim_cost").alias("spread"),
        )
        .collect()
    }
    held_out = stats[False]
    assert held_out["n"] > 0
    # The model must explain part of the cost spread on rows it never saw.
    assert held_out["rmse"] < held_out["spread"]
    assert scored.where(F.col("expected_claim_cost").isNull()).count() == 0


def test_model_runs_on_rows_with_nulls_and_repeats(spark):
    scored = reports.expected_claim_cost_model(spark, sample("odd"))
    assert scored.count() == spark.read.parquet(f"{sample('odd')}/encounters.parquet").count()
