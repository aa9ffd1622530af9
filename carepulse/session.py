"""Session settings the jobs rely on.

Month, year and age are calendar values in UTC, so every job pins the session
time zone. Lineage is cut only through the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; a private folder is created only when that
setting is absent, as on a laptop or in tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings a cluster job wants for these plans: UTC calendar math, adaptive
# execution (runtime broadcast by measured size under a fixed threshold,
# partition coalescing and skewed-partition splitting for the hot facility and
# NULL keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results (time zone) on a live session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", app_name: str = "carepulse", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="carepulse-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark)}/carepulse/{name}/{uuid.uuid4().hex}"
