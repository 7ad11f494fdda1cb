"""Business definitions: price drop, panic score, anomaly flag, labels and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    md5,
    try_divide,
    when,
)

from tickmood.functions.columns import ColumnOrName, column, round_for_comparison
from tickmood.settings import DEFAULTS, Settings


def price_drop_ratio(price: ColumnOrName, prior_price: ColumnOrName) -> Column:
    """Return the drop as a fraction of the prior price; 0 for a rise or an undefined ratio."""
    return greatest(
        lit(0.0), try_divide(column(prior_price) - column(price), prior_price)
    )


def negative_intensity(sentiment: ColumnOrName) -> Column:
    """Return the magnitude of negative sentiment, or 0 if sentiment is positive or null."""
    return greatest(lit(0.0), -column(sentiment))


def panic_score(
    drop_ratio: ColumnOrName, sentiment: ColumnOrName, settings: Settings = DEFAULTS
) -> Column:
    """Return the weighted sum of price drop and negative sentiment, capped at 1."""
    price_component = column(drop_ratio) * settings.drop_weight
    sentiment_component = negative_intensity(sentiment) * settings.sentiment_weight
    return least(lit(1.0), price_component + sentiment_component)


def panic_band(panic: ColumnOrName, settings: Settings = DEFAULTS) -> Column:
    """Classify as ``panic``, ``quiet`` or ``middle``; a value on a threshold is ``middle``."""
    level = round_for_comparison(panic)
    return (
        when(level > settings.panic_above, "panic")
        .when(level < settings.quiet_below, "quiet")
        .otherwise("middle")
    )


def volatility_score(stddev: ColumnOrName) -> Column:
    """Return the rolling standard deviation, or 0 if the window frame contains no prices."""
    return coalesce(stddev, lit(0.0))


def anomaly_flag(
    stddev: ColumnOrName,
    mean: ColumnOrName,
    volume: ColumnOrName,
    settings: Settings = DEFAULTS,
) -> Column:
    """Flag high price volatility on high volume; false if any input is null."""
    is_volatile = column(stddev) > column(mean) * settings.volatility_ratio
    return coalesce(is_volatile & (column(volume) > settings.min_volume), lit(False))


def sentiment_label(score: ColumnOrName, settings: Settings = DEFAULTS) -> Column:
    """Return ``Bullish`` above the neutral band, ``Bearish`` below it, otherwise ``Neutral``."""
    return (
        when(column(score) > settings.neutral_band, "Bullish")
        .when(column(score) < -settings.neutral_band, "Bearish")
        .otherwise("Neutral")
    )


def surrogate_key(*key_cols: ColumnOrName) -> Column:
    """Return the hex MD5 of the columns concatenated without a separator; null if any is null."""
    return md5(concat(*[column(key_col).cast("string") for key_col in key_cols]))


def price_label(price: ColumnOrName, decimals: int | None = None) -> Column:
    """Format a price like ``$1,234.5``, with ``decimals`` places or as many as needed."""
    pattern = "#,##0.0" + "#" * 19 if decimals is None else decimals
    return concat(lit("$"), call_function("format_number", column(price), lit(pattern)))
