"""SparkSession setup with the recommended configuration. Jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master comes from ``spark-submit`` unless overridden."""
    conf = SparkConf().setAll(list({**RECOMMENDED_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.appName("tickmood").config(conf=conf).getOrCreate()


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a built-in Spark config, restoring its previous value on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)
