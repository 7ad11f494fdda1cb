"""Upsert resent and late-arriving ticks into an anomaly mart keyed by asset and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tickmood.functions.clock import to_utc_date
from tickmood.models.rolling import add_price_measures
from tickmood.models.staging import read_ticks, valid_ticks
from tickmood.operators.series import Series
from tickmood.operators.unions import union_by_name
from tickmood.plans.progress import Backlog
from tickmood.plans.stale import BATCH_ORDER, find_stale_parts
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    LANDED,
    PRICE,
    SEQ,
    TIME,
    VOLATILITY,
    VOLUME,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Draft, Warehouse, Write

CURRENT_ANOMALIES = "current_anomalies"

_TICK_COLUMNS = (ASSET, TIME, SEQ, PRICE, VOLUME, LANDED, "versions")


def latest_versions(ticks: DataFrame, *within: Column) -> DataFrame:
    """Deduplicate by asset and timestamp, keeping the last landed tick and summing ``versions``."""
    aggregates = {"versions": F.sum("versions")}
    if BATCH_ORDER in ticks.columns:
        aggregates[BATCH_ORDER] = F.max(BATCH_ORDER)
    value_columns = [
        name
        for name in ticks.columns
        if name not in (ASSET, TIME, LANDED, SEQ, *aggregates)
    ]
    latest_tick = F.max(struct(LANDED, SEQ, *value_columns)).alias("winner")
    return (
        ticks.groupBy(ASSET, TIME, *within)
        .agg(latest_tick, *[expr.alias(name) for name, expr in aggregates.items()])
        .select(ASSET, TIME, "winner.*", *aggregates)
    )


def upsert_landings(
    warehouse: Warehouse, ticks: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Upsert unprocessed valid ticks, publishing one release per landing date.

    An interrupted run resumes at the next unprocessed date. Applying a date is idempotent.
    """
    backlog = Backlog.of(warehouse.current(), f"{CURRENT_ANOMALIES}_applied", ticks)
    pending_ticks = valid_ticks(backlog.rows).withColumn(
        "versions", lit(1).cast("bigint")
    )
    landing_date = to_utc_date(LANDED)
    latest_ticks = latest_versions(pending_ticks.select(*_TICK_COLUMNS), landing_date)
    staging = Warehouse.at(warehouse.spark).publish(
        {
            "winners": Write(latest_ticks, partition=landing_date, rebalance=True),
            "landings": Write(backlog.rows.select(SEQ, LANDED), partition=landing_date),
        }
    )
    for date in backlog.dates:
        with warehouse.drafting() as draft:
            progress_writes = backlog.of_date(
                date, staging.read("landings", [date])
            ).settle(draft)
            draft.write(
                {
                    **_upsert(draft, staging.read("winners", [date]), settings),
                    **progress_writes,
                }
            )
    with warehouse.drafting() as draft:
        if not draft.has(CURRENT_ANOMALIES):
            draft.write(_upsert(draft, staging.read("winners"), settings))


def _upsert(draft: Draft, updates: DataFrame, settings: Settings) -> dict[str, Write]:
    stale = find_stale_parts(
        draft, CURRENT_ANOMALIES, updates, settings, resolve=latest_versions
    )
    ticks = union_by_name(
        stale.with_stored(draft, CURRENT_ANOMALIES, updates), stale.context
    )
    series = Series.plan(ticks, order=(TIME,), before=settings.lookback)
    # Each timestamp has at most one stored row and one update, so the merge and metrics share a sort.
    timestamp_window = series.window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    merge_columns = {
        "versions": F.sum("versions").over(timestamp_window),
        "wins": struct(LANDED, SEQ)
        == F.max(struct(LANDED, SEQ)).over(timestamp_window),
    }
    latest_ticks = series.split(ticks).withColumns(merge_columns).where("wins")
    with_measures = series.rejoin(
        add_price_measures(latest_ticks, series.window(), settings)
    )
    recomputed = stale.inside(with_measures.select(*_TICK_COLUMNS, VOLATILITY, ANOMALY))
    return {CURRENT_ANOMALIES: stale.patch(draft, CURRENT_ANOMALIES, recomputed)}


def upsert_anomalies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each landing date into an anomaly mart keyed by asset and time; return the mart."""
    warehouse = Warehouse.at(spark, target)
    upsert_landings(warehouse, read_ticks(spark, data_dir))
    return warehouse.read(CURRENT_ANOMALIES).drop(LANDED)
