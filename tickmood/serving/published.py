"""Serve dashboard pages from the published marts, reading only the date partitions they need."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickmood.models.staging import has_asset_and_time
from tickmood.schemas import ANOMALY_MART, ASSET, PANIC_MART, SEQ, TIME
from tickmood.serving import pages
from tickmood.sources.tables import read_recent_partitions
from tickmood.sources.warehouse import Warehouse

# Maps each page to its source mart, followed by the transformations to apply in order.
PAGES = {
    "asset_scorecard": (PANIC_MART, pages.overview),
    "recent_panic": (PANIC_MART, pages.panic_page),
    "panic_tail": (PANIC_MART, pages.panic_page, pages.last_rows_per_asset),
    "recent_volatility": (ANOMALY_MART, pages.volatility_page),
    "volatility_snapshot": (
        ANOMALY_MART,
        pages.volatility_page,
        pages.volatility_metrics,
    ),
    "ranked_anomalies": (ANOMALY_MART, pages.volatility_page, pages.flagged_rows),
}

_TIME_SERIES = (pages.panic_page, pages.volatility_page)


def published_page(
    warehouse: Warehouse, page: str, asset: str | None = None
) -> DataFrame:
    """Build a page from :data:`PAGES`, optionally for one asset, with time series oldest first."""
    mart, *transforms = PAGES[page]
    recent = None
    if transforms[0] in _TIME_SERIES:
        recent = read_recent_partitions(
            warehouse.spark, warehouse.root, mart, TIME, _has_full_page
        )
    df = recent or warehouse.read(mart)
    for transform in transforms:
        df = transform(df)
    if asset is None:
        return df
    filtered = df.where(col(ASSET) == asset)
    return filtered.orderBy(TIME, SEQ) if transforms[-1] in _TIME_SERIES else filtered


def _has_full_page(facts: DataFrame) -> bool:
    return (
        facts.where(has_asset_and_time()).limit(pages.PAGE_TICKS).count()
        == pages.PAGE_TICKS
    )
