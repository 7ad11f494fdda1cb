"""Deduplicate and compact the append-only landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tickmood.functions.clock import to_utc_date
from tickmood.models.staging import union_feeds
from tickmood.schemas import EVENT_DATE, FEED, LANDED, LANDING_TABLES, SEQ
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Release, Warehouse, Write


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate on all but ``seq`` and ``landed_at``; keep the first row and count ``copies``."""
    payload_cols = [name for name in df.columns if name not in (SEQ, LANDED)]
    return (
        df.groupBy(*payload_cols)
        .agg(F.min(struct(LANDED, SEQ)).alias("first"), count("*").alias("copies"))
        .select(f"first.{SEQ}", *payload_cols, f"first.{LANDED}", "copies")
    )


def compact(warehouse: Warehouse, data_dir: str) -> Release:
    """Deduplicate both landing tables and publish a few large files, partitioned by event date."""
    return warehouse.publish(
        {
            table: Write(
                deduplicate_deliveries(read_table(warehouse.spark, data_dir, table)),
                partition=to_utc_date("timestamp"),
                rebalance=True,
            )
            for table in LANDING_TABLES.values()
        }
    )


def compact_landing_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact both landing tables and return each deduplicated row with its delivery count."""
    release = compact(Warehouse.at(spark, target), data_dir)
    deduplicated = union_feeds(
        *[release.read(table) for table in LANDING_TABLES.values()]
    )
    return deduplicated.select(
        FEED, SEQ, to_utc_date("timestamp").alias(EVENT_DATE), "copies"
    )
