"""End-to-end pipeline from broker messages to landing tables, marts and the asset scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from tickmood.models.layers import Layers
from tickmood.models.staging import is_valid, union_feeds, stage
from tickmood.operators.newest import latest_value
from tickmood.plans.build import read_asset_names, write_marts
from tickmood.schemas import (
    ASSET,
    LANDING_TABLES,
    PANIC,
    PANIC_MART,
    PRICE,
    SENTIMENT,
    SEQ,
    TIME,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Release, Warehouse, Write
from tickmood.streaming.ingest import Ingestion

INVALID_ROWS = "invalid_rows"


def ingest_and_build_marts(
    warehouse: Warehouse, data_dir: str, settings: Settings = DEFAULTS
) -> Release:
    """Ingest new messages, then rebuild the marts from the valid rows.

    Timestamp ties are broken by broker order, so the marts do not depend on ingestion order.
    """
    Ingestion(warehouse).run_to_end(data_dir)
    broker_order = struct("partition_no", "msg_offset", SEQ)
    with warehouse.drafting() as draft:
        staged = {
            feed: stage(draft.read(name), feed) for feed, name in LANDING_TABLES.items()
        }
        invalid = union_feeds(
            *[df.where(~is_valid(feed)) for feed, df in staged.items()]
        )
        ticks, posts = (
            df.where(is_valid(feed)).withColumn(SEQ, broker_order)
            for feed, df in staged.items()
        )
        draft.write({INVALID_ROWS: Write(invalid)})
        asset_names = read_asset_names(warehouse.spark, data_dir)
        write_marts(draft, Layers(ticks, posts, settings), asset_names)
    return warehouse.current()


def messages_to_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each asset's tick count and latest price, sentiment and panic from messages."""
    panic_mart = ingest_and_build_marts(Warehouse.at(spark, target), data_dir).read(
        PANIC_MART
    )
    latest = latest_value(struct(TIME, PRICE, SENTIMENT, PANIC))
    return (
        panic_mart.groupBy(ASSET)
        .agg(latest.alias("newest"), count("*").alias("ticks"))
        .select(ASSET, "newest.*", "ticks")
        .select(ASSET, TIME, PRICE, "ticks", SENTIMENT, PANIC)
    )
