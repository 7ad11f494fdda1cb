"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tickmood.session import session_setting

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Lets AQE coalesce a cached plan's shuffle partitions; otherwise each is written as its own file.
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_checkpoint_root(spark).rstrip('/')}/tickmood/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory as Parquet and read it back.

    This truncates the lineage and provides accurate size statistics, which Spark uses to choose
    between broadcast and shuffle joins downstream.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Call :func:`materialize` and return the result with the values of ``aggregates`` over it.

    An ``Observation`` would save a job, but in Spark 4.1 it breaks the session's later ML models.
    """
    materialized = materialize(rows)
    return materialized, tuple(materialized.agg(*aggregates).first())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    with session_setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_CONF, True):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickmood-"))
    return sc.getCheckpointDir()
