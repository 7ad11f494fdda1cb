"""Regression weights for price drop and negative sentiment as predictors of forward losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    try_divide,
    var_pop,
    when,
)

from tickmood.functions.clock import bucket_start
from tickmood.functions.measures import negative_intensity
from tickmood.models.marts import bucket_sentiment
from tickmood.models.minutes import minute_closes
from tickmood.models.rolling import rolling_prices_with_lookups
from tickmood.models.staging import read_valid_feeds
from tickmood.schemas import ASSET, DROP, PRICE, SENTIMENT
from tickmood.settings import DEFAULTS, Settings

# Predictors whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def later_losses(
    ticks: DataFrame, posts: DataFrame, horizon: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid tick's price drop, negative sentiment intensity and forward loss.

    The loss is the negative log return from the tick to the close ``horizon`` minutes later.
    """
    forward_closes = minute_closes(ticks).select(
        ASSET,
        bucket_start(col("minute") - horizon).alias("valid_from"),
        bucket_start(col("minute") - horizon + 1).alias("valid_until"),
        col("close").alias("value"),
    )
    lookups = {
        SENTIMENT: bucket_sentiment(posts, settings),
        "later_close": forward_closes,
    }
    return (
        rolling_prices_with_lookups(ticks, lookups, settings)
        .where(col("later_close").isNotNull())
        .select(
            col(DROP).alias("drop"),
            negative_intensity(SENTIMENT).alias("intensity"),
            log(col(PRICE) / col("later_close")).alias("loss"),
        )
    )


def fit_least_squares(losses: DataFrame) -> DataFrame:
    """Fit ``loss`` by ordinary least squares in one aggregation; a non-unique fit yields nulls."""
    moments = losses.agg(
        count("*").alias("observations"),
        *[avg(name).alias(name) for name in ("drop", "intensity", "loss")],
        var_pop("drop").alias("dd"),
        var_pop("intensity").alias("ii"),
        var_pop("loss").alias("ll"),
        covar_pop("drop", "intensity").alias("di"),
        covar_pop("drop", "loss").alias("dl"),
        covar_pop("intensity", "loss").alias("il"),
    )
    var_d, var_i, var_l, cov_di, cov_dl, cov_il = map(
        col, ("dd", "ii", "ll", "di", "dl", "il")
    )
    determinant = when(
        cov_di * cov_di < (1 - _COLLINEARITY_TOLERANCE) * var_d * var_i,
        var_d * var_i - cov_di * cov_di,
    )
    drop_weight = (cov_dl * var_i - cov_il * cov_di) / determinant
    intensity_weight = (cov_il * var_d - cov_dl * cov_di) / determinant
    explained_mean = drop_weight * col("drop") + intensity_weight * col("intensity")
    return moments.select(
        "observations",
        (col("loss") - explained_mean).alias("intercept"),
        drop_weight.alias("drop_weight"),
        intensity_weight.alias("intensity_weight"),
        try_divide(drop_weight * cov_dl + intensity_weight * cov_il, var_l).alias(
            "r_squared"
        ),
    )


def fit_panic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price drop and negative sentiment weights, to compare with the configured ones."""
    return fit_least_squares(later_losses(*read_valid_feeds(spark, data_dir)))
