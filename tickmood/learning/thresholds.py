"""Per-asset volatility thresholds, fitted by iterative outlier removal (sigma clipping)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, max_by, rint, sqrt, when

from tickmood.functions.columns import BILLION
from tickmood.models.rolling import add_price_measures
from tickmood.models.staging import read_valid_ticks
from tickmood.operators.hops import traverse_skip_pointers
from tickmood.operators.series import Series, with_running_totals
from tickmood.operators.totals import sum_of
from tickmood.schemas import ASSET, DEVIATION, MEAN_PRICE, PRICE
from tickmood.scratch import materialize
from tickmood.settings import DEFAULTS, Settings

# A value is removed only if it exceeds the threshold by more than 1e-12. Values are scaled by 1e9.
_MARGIN = 1e-12 * BILLION


def compute_relative_volatilities(
    ticks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price stddev / mean for each full rolling window of valid ticks, scaled by 1e9."""
    series = Series.plan(ticks, before=settings.lookback)
    window = series.window()
    rolling_stats = add_price_measures(
        series.split(ticks), window, settings
    ).withColumn(
        "is_full", lag(PRICE, settings.frame_rows - 1).over(window).isNotNull()
    )
    volatility = rint(col(DEVIATION) / col(MEAN_PRICE) * BILLION).cast("bigint")
    return (
        series.rejoin(rolling_stats)
        .where("is_full")
        .select(ASSET, volatility.alias("value"))
    )


def clip_outliers(values: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Remove each asset's values above ``mean + num_stddevs * stddev`` until convergence.

    The retained values are always a prefix of the sorted values. One pass of running totals
    therefore gives the threshold for every prefix, and clipping follows skip pointers down these
    thresholds. The data is sorted once, regardless of the number of iterations.
    """
    value, count = col("value"), col("count")
    decimal_value = value.cast("decimal(10, 0)")
    moments = {
        "kept_frames": sum_of(count),
        "total": sum_of(decimal_value * count),
        "squares": sum_of(decimal_value * decimal_value * count),
    }
    value_counts = materialize(values.groupBy(ASSET, "value").count())
    candidates = with_running_totals(value_counts, moments, order=("value",))
    upper_bound = floor(col("limit") + _MARGIN)
    skip_pointers = materialize(
        candidates.withColumn("limit", _clip_threshold(num_stddevs)).select(
            ASSET,
            (-value).alias("place"),
            when(upper_bound < value, -upper_bound).alias("skip_to"),
            "kept_frames",
            "limit",
        )
    )
    return (
        skip_pointers.join(
            materialize(traverse_skip_pointers(skip_pointers)), [ASSET, "place"]
        )
        .groupBy(ASSET)
        .agg(
            F.max("kept_frames").alias("frames"),
            F.min("kept_frames").alias("kept_frames"),
            F.max("hop").alias("rounds"),
            (max_by("limit", "hop") / BILLION).alias("threshold"),
        )
    )


def _clip_threshold(num_stddevs: float) -> Column:
    """Return ``mean + num_stddevs * stddev``, centring the exact sums before casting to double."""
    count = col("kept_frames")
    total = col("total")
    rounded_mean = (
        rint(total.cast("double") / count).cast("bigint").cast("decimal(10, 0)")
    )
    remainder = total - rounded_mean * count
    centred_squares = col("squares") - rounded_mean * (total + remainder)
    offset = remainder.cast("double") / count
    variance = centred_squares.cast("double") / count - offset * offset
    return total.cast("double") / count + num_stddevs * sqrt(variance)


def calibrate_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a relative volatility threshold for each asset, as an alternative to the fixed 2%."""
    return clip_outliers(
        compute_relative_volatilities(read_valid_ticks(spark, data_dir))
    )
