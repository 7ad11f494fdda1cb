"""Parameterized, read-only SQL over any layer, and single-asset drill-down queries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from tickmood.functions.columns import finite_or_null
from tickmood.models.layers import Layers
from tickmood.models.marts import add_signals, bucket_sentiment
from tickmood.models.rolling import add_price_measures
from tickmood.models.staging import has_asset_and_time, read_posts, read_ticks
from tickmood.operators.newest import newest
from tickmood.operators.series import Series, with_row_number
from tickmood.operators.totals import count_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ANOMALY_MART,
    ASSET,
    LANDING_TABLES,
    PANIC,
    PANIC_MART,
    PRICE,
    SCORE,
    SEQ,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
)
from tickmood.serving.pages import PAGE_POSTS, PAGE_TICKS, VOLATILITY_NAMES
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import has_table, read_table
from tickmood.sources.warehouse import Release


def register_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Register the tables in ``data_dir`` and their staging and rolling layers as temp views."""
    existing_tables = [
        name for name in TABLE_SCHEMAS if has_table(spark, data_dir, name)
    ]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    if set(LANDING_TABLES.values()) <= set(existing_tables):
        Layers(
            read_ticks(spark, data_dir), read_posts(spark, data_dir), settings
        ).register_views()


def register_release(release: Release) -> None:
    """Register a release's tables as temp views. Filter facts on ``event_date`` to prune partitions."""
    for name in release.table_names:
        reader = (
            release.read_dated if name in (PANIC_MART, ANOMALY_MART) else release.read
        )
        reader(name).createOrReplaceTempView(name)


def query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping | None = None,
    **dataframes: DataFrame,
) -> DataFrame:
    """Run a read-only query with ``:name`` parameter markers and ``{name}`` DataFrame references.

    Parameters are bound as values, never interpolated into the SQL. The statement is wrapped in a
    subquery, so Spark's parser rejects any write command.
    """
    return spark.sql(f"SELECT * FROM (\n{sql}\n)", dict(parameters or {}), **dataframes)


def most_active_asset(ticks: DataFrame) -> str | None:
    """Return the ticker with the most timestamped ticks, or None. Ties break alphabetically."""
    counts = ticks.where(has_asset_and_time()).groupBy(ASSET).count()
    top_row = counts.orderBy(desc("count"), ASSET).first()
    return top_row[ASSET] if top_row else None


def price_history(
    ticks: DataFrame, asset: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an asset's full price and volatility history, sorted and numbered oldest first."""
    asset_ticks = query(
        ticks.sparkSession,
        "SELECT * FROM {ticks} WHERE asset_ticker = :asset AND fact_timestamp IS NOT NULL",
        {"asset": asset},
        ticks=ticks,
    )
    series = Series.plan(asset_ticks, before=settings.lookback)
    with_measures = add_price_measures(
        series.split(asset_ticks), series.window(), settings
    )
    return (
        series.running(with_measures, {"position": count_of()})
        .select("position", SEQ, TIME, ASSET, *VOLATILITY_NAMES)
        .withColumnsRenamed(VOLATILITY_NAMES)
        .orderBy("position")
    )


def panic_and_posts(
    ticks: DataFrame, posts: DataFrame, asset: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an asset's timestamped ticks with their panic index, followed by its posts.

    Each ``page`` is sorted oldest first. ``is_recent`` flags rows also on the all-assets page.
    """
    ticks, posts = (df.where(has_asset_and_time()) for df in (ticks, posts))
    asset_ticks, asset_posts = (
        df.where(col(ASSET) == lit(asset)) for df in (ticks, posts)
    )

    def build_common_columns(
        page: str, all_assets_df: DataFrame, page_size: int
    ) -> list[Column | str]:
        recent_cutoff = (
            newest(all_assets_df, page_size).select(F.min(struct(TIME, SEQ))).scalar()
        )
        is_recent = (struct(TIME, SEQ) >= recent_cutoff).alias("is_recent")
        return [lit(page).alias("page"), "position", SEQ, TIME, ASSET, is_recent]

    series = Series.plan(asset_ticks, before=1)
    segmented = series.split(asset_ticks)
    signals = add_signals(
        series, segmented, bucket_sentiment(asset_posts, settings), settings
    )
    panic = series.running(
        signals, {"position": count_of()}, summary=series.originals(segmented)
    )
    score = finite_or_null(SCORE).alias("sentiment_score")
    return union_by_name(
        panic.select(*build_common_columns("panic", ticks, PAGE_TICKS), PRICE, PANIC),
        with_row_number(asset_posts).select(
            *build_common_columns("sentiment", posts, PAGE_POSTS), TEXT, score
        ),
    ).orderBy("page", "position")


def asset_panic_and_posts(
    spark: SparkSession, data_dir: str, asset: str | None = None
) -> DataFrame:
    """Return the panic series and posts for an asset (default: most active), oldest first."""
    ticks = read_ticks(spark, data_dir)
    posts = read_posts(spark, data_dir)
    return panic_and_posts(
        ticks, posts, most_active_asset(ticks) if asset is None else asset
    )


def asset_series(
    spark: SparkSession, data_dir: str, asset: str | None = None
) -> DataFrame:
    """Return the price and volatility series for an asset (default: most active), oldest first."""
    ticks = read_ticks(spark, data_dir)
    return price_history(ticks, most_active_asset(ticks) if asset is None else asset)
