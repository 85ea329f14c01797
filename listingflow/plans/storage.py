"""Where a job may write intermediate and published data.

Lineage is cut with ``DataFrame.checkpoint()``, which writes to the
checkpoint folder the cluster names (``spark.checkpoint.dir``, a shared
file system). The library never picks a machine-local folder itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Spark's setting for queries whose shuffles leave the disk when they end, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none yet. Other storage errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def in_model_order(stored: DataFrame) -> DataFrame:
    """A stored snapshot table with its audit columns last, as the model has them; readers put the partition column there."""
    audit = [c for c in stored.columns if c.startswith("dbt_")]
    return stored.select(*(c for c in stored.columns if c not in audit), *audit)


def checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return found


def settled(rows: DataFrame, counted: Column | None = None) -> tuple[DataFrame, int]:
    """``rows`` checkpointed, and how many there are, or how many meet ``counted``.

    They are counted while they are written. The shuffles behind them are not
    needed again and leave the disk at once, so that a job of many rounds
    holds the files of one round only.
    """
    conf, seen = rows.sparkSession.conf, Observation()
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        stored = rows.observe(seen, F.count_if(F.lit(True) if counted is None else counted).alias("rows")).checkpoint()
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return stored, int(seen.get["rows"])
