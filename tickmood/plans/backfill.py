"""Merge CSV price history into the landed ticks, keeping one row per ticker and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct, when

from tickmood.functions.clock import to_utc_date
from tickmood.functions.columns import finite_or_null
from tickmood.operators.unions import union_by_name
from tickmood.plans.progress import Backlog
from tickmood.schemas import PRICE_FEED, RAW_PRICES, SEQ
from tickmood.scratch import materialize
from tickmood.sources.csv_history import (
    read_csv_history,
    rejected_lines,
    clear_accepted_line_text,
)
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Warehouse, Write

MERGED_PRICES = "merged_prices"
SKIPPED_LINES = "backfill_skipped_lines"
SKIPPED_TICKS = "backfill_skipped_ticks"

_KEY = ("ticker", "timestamp")


def merge_backfill(warehouse: Warehouse, landed: DataFrame, records: DataFrame) -> None:
    """Upsert CSV records and unprocessed landed ticks into the merged prices table.

    Each stored row retains its highest-precedence tick and CSV line, so merges are idempotent and
    order-independent. Only the date partitions that receive rows are rewritten.
    """
    has_key = col("ticker").isNotNull() & col("timestamp").isNotNull()
    flagged = records.withColumn("reason", coalesce("reason", when(~has_key, "no_key")))
    csv_lines = materialize(clear_accepted_line_text(flagged))
    with warehouse.drafting() as draft:
        backlog = Backlog.of(draft, f"{MERGED_PRICES}_applied", landed)
        ticks = backlog.rows
        candidates = union_by_name(
            ticks.where(has_key).select(*_KEY, _merge_candidate(SEQ).alias("tick")),
            csv_lines.where("reason IS NULL").select(
                *_KEY, _merge_candidate("file_name", "line_no").alias("line")
            ),
        )
        if draft.has(MERGED_PRICES):
            dates = candidates.agg(collect_set(to_utc_date("timestamp"))).first()[0]
            candidates = union_by_name(candidates, draft.read(MERGED_PRICES, dates))
        draft.write(
            {
                MERGED_PRICES: Write(
                    _resolve_conflicts(candidates),
                    "replace_partitions",
                    to_utc_date("timestamp"),
                    rebalance=True,
                ),
                SKIPPED_TICKS: Write(ticks.where(~has_key), "append"),
                SKIPPED_LINES: draft.unseen(
                    SKIPPED_LINES, rejected_lines(csv_lines), ["file_name", "line_no"]
                ),
                **backlog.settle(draft),
            }
        )


def _merge_candidate(*order_cols: str) -> Column:
    """Build a price and volume struct that sorts by ``order_cols``; the max takes precedence."""
    quote = struct(
        finite_or_null("price").alias("price"), finite_or_null("volume").alias("volume")
    )
    return struct(*order_cols, quote.alias("quote"))


def _resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Return each key's highest-precedence tick and CSV line, merged values and merge action."""
    tick_quote = col("tick.quote")
    csv_quote = col("line.quote")
    action = (
        when(tick_quote.isNull(), "inserted")
        .when(csv_quote.isNull(), "kept")
        .when(tick_quote == csv_quote, "confirmed")
        .otherwise("updated")
    )
    quote = coalesce(csv_quote, tick_quote)
    return (
        candidates.groupBy(*_KEY)
        .agg(F.max("tick").alias("tick"), F.max("line").alias("line"))
        .withColumns(
            {"price": quote["price"], "volume": quote["volume"], "action": action}
        )
    )


def merge_price_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill missing ticks and corrections from the CSV history and return the merged table."""
    warehouse = Warehouse.at(spark, target)
    records = read_csv_history(spark, data_dir, PRICE_FEED)
    merge_backfill(warehouse, read_table(spark, data_dir, RAW_PRICES), records)
    return warehouse.read(MERGED_PRICES).drop("tick", "line")
