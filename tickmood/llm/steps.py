"""Materialize intermediate results to avoid recomputation and survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickmood.scratch import materialize
from tickmood.session import session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files without waiting for GC."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, True)


def stored(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)
