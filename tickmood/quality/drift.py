"""Detect day-over-day distribution drift in each asset's measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, explode, lit

from tickmood.functions.clock import to_utc_date
from tickmood.functions.columns import round_for_comparison
from tickmood.operators.series import with_running_totals
from tickmood.operators.totals import sum_of
from tickmood.schemas import (
    ASSET,
    EVENT_DATE,
    MEAN_PRICE,
    PANIC,
    SENTIMENT,
    TIME,
    VOLATILITY,
)
from tickmood.scratch import materialize

MONITORED_COLUMNS = (ASSET, TIME, SENTIMENT, PANIC, VOLATILITY, MEAN_PRICE)


def daily_drift(facts: DataFrame, max_distance: float = 0.25) -> DataFrame:
    """Compute day-over-day drift per asset, measure and date, where both days have ticks.

    ``facts`` must contain the :data:`MONITORED_COLUMNS` of valid ticks. ``distance`` is the exact
    Kolmogorov-Smirnov statistic, based on cumulative counts over the distinct values of both days.
    """
    measures = {
        "sentiment": round_for_comparison(SENTIMENT),
        "panic": round_for_comparison(PANIC),
        "volatility": round_for_comparison(col(VOLATILITY) / col(MEAN_PRICE)),
    }
    lag_days = col("age")
    counts = [
        count_if(lag_days == 0).alias("ticks"),
        count_if(lag_days == 1).alias("previous_ticks"),
    ]
    exploded = facts.withColumn("age", explode(lit([0, 1]))).withColumns(
        {EVENT_DATE: date_add(to_utc_date(TIME), lag_days), **measures}
    )
    daily_counts = exploded.groupBy(ASSET, EVENT_DATE).agg(*counts)
    keys = (ASSET, "measure", EVENT_DATE)
    values = exploded.unpivot(
        [ASSET, EVENT_DATE, "age"], list(measures), "measure", "value"
    )
    values = materialize(values.groupBy(*keys, "value").agg(*counts))
    cumulative_counts = {"now": sum_of("ticks"), "before": sum_of("previous_ticks")}
    cdf_diff = col("now") / col("ticks") - col("before") / col("previous_ticks")
    return (
        with_running_totals(values, cumulative_counts, keys, ("value",))
        .select(*keys, *cumulative_counts)
        .join(
            materialize(daily_counts.where("ticks > 0 AND previous_ticks > 0")),
            [ASSET, EVENT_DATE],
        )
        .groupBy(*keys, "ticks", "previous_ticks")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
        .withColumn("passed", round_for_comparison("distance") <= max_distance)
    )
