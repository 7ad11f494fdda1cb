"""Shared DataFrame union helper used by all jobs."""

from functools import reduce

from pyspark.sql import DataFrame

# Spark 4.1 may skip the shuffle after a union of co-partitioned inputs, and then lose that
# partitioning when it reuses one of their exchanges, which splits groups and gives wrong results.
_UNION_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Disables ``spark.sql.unionOutputPartitioning`` for the session.
    """
    dfs[0].sparkSession.conf.set(_UNION_PARTITIONING_CONF, False)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
