"""Full rebuilds of the marts, without the quality gate."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tickmood.functions.clock import to_utc_date
from tickmood.functions.columns import finite_or_null
from tickmood.models.layers import Layers
from tickmood.models.marts import (
    ANOMALY_COLUMNS,
    ANOMALY_MART_COLUMNS,
    PANIC_COLUMNS,
    anomaly_key,
    asset_dimension,
    market_anomalies,
    panic_index,
)
from tickmood.models.staging import read_posts, read_ticks, stage
from tickmood.plans.load import load_csv
from tickmood.schemas import (
    ANOMALY_MART,
    ASSET_DIMENSION,
    FEEDS,
    LANDING_TABLES,
    PANIC_MART,
    PRICE,
    PRICE_FEED,
    SCORE,
    SEQ,
    TABLE_SCHEMAS,
    TIME,
    TRACKED_ASSETS,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import has_table, literal_table, read_table
from tickmood.sources.warehouse import Draft, Release, Warehouse, Write

# Fallback (ticker, display name, keyword) rows used when there is no tracked_assets table.
DEFAULT_ASSETS = (
    ("BTCUSDT", "Bitcoin / US Dollar Tether", "BTC"),
    ("ETHUSDT", "Ethereum / US Dollar Tether", "ETH"),
    ("SOLUSDT", "Solana / US Dollar Tether", "SOL"),
)

FACT_COLUMNS = tuple(dict.fromkeys(PANIC_COLUMNS + ANOMALY_COLUMNS))


def read_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked assets table, falling back to ``DEFAULT_ASSETS`` if it does not exist."""
    if has_table(spark, data_dir, TRACKED_ASSETS):
        return read_table(spark, data_dir, TRACKED_ASSETS)
    return literal_table(spark, DEFAULT_ASSETS, TABLE_SCHEMAS[TRACKED_ASSETS])


def replace_partitioned_by_date(facts: DataFrame) -> Write:
    """Return a write that overwrites a fact table, partitioned by event date."""
    return Write(facts, partition=to_utc_date(TIME))


def write_marts(
    draft: Draft, layers: Layers, assets: DataFrame, **extra_tables: Sequence[str]
) -> None:
    """Overwrite all three marts in a draft, plus ``extra_tables`` with the given per-tick columns.

    All tick-grain tables are computed in a single shuffle and share their data files.
    """
    tables = {
        PANIC_MART: PANIC_COLUMNS,
        ANOMALY_MART: ANOMALY_MART_COLUMNS,
        **extra_tables,
    }
    columns = dict.fromkeys(name for names in tables.values() for name in names)
    facts = replace_partitioned_by_date(
        layers.signals().select("*", anomaly_key()).select(*columns)
    )
    draft.write(
        {ASSET_DIMENSION: Write(asset_dimension(layers.ticks, assets)), "facts": facts}
    )
    draft.split("facts", tables)


def rebuild_marts(warehouse: Warehouse, layers: Layers, assets: DataFrame) -> Release:
    """Overwrite all three marts and publish them atomically."""
    with warehouse.drafting() as draft:
        write_marts(draft, layers, assets)
    return warehouse.current()


def build_marts(
    warehouse: Warehouse,
    data_dir: str,
    source: Literal["csv", "landing"] = "csv",
    settings: Settings = DEFAULTS,
) -> Release:
    """Run a manual build from the CSV history or the landing tables.

    The marts are published as tables, and their upstream layers are registered as session views.
    """
    spark = warehouse.spark
    if source == "csv":
        release = load_csv(warehouse, data_dir)
        ticks, posts = (_stage_history(release, feed) for feed in FEEDS)
    elif source == "landing":
        ticks = read_ticks(spark, data_dir)
        posts = read_posts(spark, data_dir)
    else:
        raise ValueError(f"source must be csv or landing, not {source}")
    layers = Layers(ticks, posts, settings)
    layers.register_views()
    return rebuild_marts(warehouse, layers, read_asset_names(spark, data_dir))


def _stage_history(release: Release, feed: str) -> DataFrame:
    """Stage CSV history, breaking timestamp ties by value (nulls last) as it has no arrival order."""
    value = finite_or_null(PRICE if feed == PRICE_FEED else SCORE)
    tie_breaker = struct(value.isNull().alias("missing"), value.alias("value"), SEQ)
    return stage(release.read(LANDING_TABLES[feed]), feed).withColumn(SEQ, tie_breaker)


def build_marts_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both CSV feeds, rebuild all three marts and return the panic mart."""
    return build_marts(Warehouse.at(spark, target), data_dir).read(PANIC_MART).drop(SEQ)


def panic_index_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the panic mart from each tick's price drop and the sentiment for its minute."""
    mart = panic_index(read_ticks(spark, data_dir), read_posts(spark, data_dir))
    return (
        Warehouse.at(spark, target)
        .publish({PANIC_MART: replace_partitioned_by_date(mart)})
        .read(PANIC_MART)
    )


def market_anomalies_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the anomaly mart: each tick's surrogate key, five-tick volatility and anomaly flag."""
    write = replace_partitioned_by_date(market_anomalies(read_ticks(spark, data_dir)))
    return Warehouse.at(spark, target).publish({ANOMALY_MART: write}).read(ANOMALY_MART)


def asset_dimension_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the asset dimension: each traded ticker's surrogate key, display name and class."""
    write = Write(
        asset_dimension(read_ticks(spark, data_dir), read_asset_names(spark, data_dir))
    )
    return (
        Warehouse.at(spark, target)
        .publish({ASSET_DIMENSION: write})
        .read(ASSET_DIMENSION)
    )
