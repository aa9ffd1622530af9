"""Expected claim cost learned from encounter class, code, patient age and payer.

A Spark ML pipeline: the four features are categorical (age as its ten-year
band, so the effect of age need not be linear), indexed with unseen and NULL
values mapped to their own slot, one-hot encoded and fitted by a linear
regression. With a few hundred indicator columns the solver runs as one
distributed pass that sums a small normal-equation matrix per partition, so
training cost grows linearly with the encounters and never gathers rows.

Each encounter is scored with its expected cost, the deviation of its actual
claim from it, and that deviation in units of the residual spread of its
encounter class measured on the training rows. Rows are split into training
and held-out sets by a hash of the normalized encounter id, so the split is
stable across runs and the held-out error is an honest check of the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.keys import uuid_key
from carepulse.operators import kpis, model

CATEGORICAL = ["encounter_class", "code", "age_band", "payer_name"]
LABEL = "total_claim_cost"
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def _category(col: Column) -> Column:
    """A category label: blank text gets its own name, as ML attributes need one."""
    return F.when(F.trim(col) == "", F.lit("(blank)")).otherwise(col)


def features(encounters: DataFrame, patients: DataFrame, payers: DataFrame) -> DataFrame:
    """One row per encounter row with the four features, the claim and the split flag."""
    rows = encounters.select(
        uuid_key(F.col("id")).alias("encounter_id"),
        "start_time",
        "encounter_class",
        "code",
        uuid_key(F.col("patient_id")).alias("patient_id"),
        uuid_key(F.col("payer_id")).alias("payer_id"),
        LABEL,
    )
    joined = model.with_payer(model.with_patient(rows, patients), payers)
    age = F.timestamp_diff("YEAR", F.col("_birthdate"), F.to_date("start_time")).cast("int")
    return joined.select(
        "encounter_id",
        "start_time",
        _category(model.class_label(F.col("encounter_class"))).alias("encounter_class"),
        _category(F.coalesce(F.col("code"), F.lit("Unknown"))).alias("code"),
        kpis.age_band(age).alias("age_band"),
        _category(F.col("payer_name")).alias("payer_name"),
        F.col(LABEL).cast("double").alias("claim"),
        (F.pmod(F.xxhash64("encounter_id"), F.lit(HOLDOUT_BUCKETS)) != 0).alias("in_training"),
    )


def pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="claim", regParam=reg_param, elasticNetParam=0.0),
        ]
    )


def fit(frame: DataFrame) -> PipelineModel:
    """Fit on training rows that have a claim."""
    return pipeline().fit(frame.where(F.col("in_training") & F.col("claim").isNotNull()))


def score(fitted: PipelineModel, frame: DataFrame) -> DataFrame:
    """Expected cost, deviation and class-scaled deviation for every row."""
    scored = fitted.transform(frame).withColumnRenamed("prediction", "expected_claim_cost")
    residual = F.col("claim") - F.col("expected_claim_cost")
    spread = (
        scored.where(F.col("in_training") & F.col("claim").isNotNull())
        .groupBy("encounter_class")
        .agg(F.stddev_samp(residual).alias("_spread"))
    )
    return scored.join(F.broadcast(spread), "encounter_class", "left").select(
        "encounter_id",
        "start_time",
        "encounter_class",
        "code",
        "age_band",
        "payer_name",
        F.col("claim").alias("total_claim_cost"),
        "expected_claim_cost",
        residual.alias("deviation"),
        F.when(F.col("_spread") > 0, residual / F.col("_spread")).alias("deviation_score"),
        "in_training",
    )
