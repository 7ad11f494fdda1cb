"""Build the models from the landing tables and run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession

from tickmood.models.layers import Layers
from tickmood.models.marts import panic_index
from tickmood.models.staging import (
    has_asset_and_time,
    read_posts,
    read_ticks,
    read_valid_feeds,
)
from tickmood.plans.build import (
    panic_index_mart,
    read_asset_names,
    rebuild_marts,
    write_marts,
)
from tickmood.quality.drift import MONITORED_COLUMNS, daily_drift
from tickmood.quality.mart_checks import check_release, find_violations, score_range
from tickmood.schemas import TRACKED_ASSETS
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Warehouse


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five models from the landing tables and run their 23 column checks."""
    layers = Layers(read_ticks(spark, data_dir), read_posts(spark, data_dir))
    assets = read_table(spark, data_dir, TRACKED_ASSETS)
    release = rebuild_marts(Warehouse.at(spark), layers, assets)
    return check_release(layers, release, assets)


def panic_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panic mart and list index values outside [0, 1] and duplicate (asset, time) keys."""
    return find_violations(panic_index_mart(spark, data_dir))


def panic_index_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max panic index and sentiment over ticks with an asset and a timestamp."""
    ticks = read_ticks(spark, data_dir).where(has_asset_and_time())
    return score_range(panic_index(ticks, read_posts(spark, data_dir)))


def mart_drift_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the marts from valid rows and check each asset for day-over-day drift."""
    warehouse = Warehouse.at(spark, target)
    layers = Layers(*read_valid_feeds(spark, data_dir))
    assets = read_asset_names(spark, data_dir)
    with warehouse.drafting() as draft:
        write_marts(draft, layers, assets, watched_measures=MONITORED_COLUMNS)
    return daily_drift(warehouse.read("watched_measures"))
