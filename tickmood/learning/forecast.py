"""Anomaly forecasting with logistic regression on an asset's recent prices and posts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tickmood.functions.clock import MINUTE, bucket_start, time_literal
from tickmood.models.minutes import group_by_minute
from tickmood.models.rolling import rolling_prices
from tickmood.models.staging import (
    last_landing_midnight,
    read_ticks,
    read_valid_posts,
    valid_ticks,
)
from tickmood.operators.minutes import with_minute_windows
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    DEVIATION,
    MEAN_PRICE,
    PRICE,
    PRIOR_PRICE,
    SCORE,
    VOLUME,
)
from tickmood.scratch import materialize
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Warehouse, Write

FORECAST_MODEL = "anomaly_forecast_model"
FORECAST_QUALITY = "anomaly_forecast_quality"
HORIZON_MINUTES = 5

# Each feature is computed over the last 1, 5 and 60 minutes.
_LOOKBACK_MINUTES = (1, 5, 60)

# Scale of the log1p transform; relative moves below this have little effect on the features.
_BASELINE_VOLATILITY = 1e-3
_PROBABILITY_STEPS = 10_000


def build_minute_examples(
    ticks: DataFrame, posts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one labelled example per asset and minute with valid ticks.

    The ``inputs`` features use data up to the end of the minute; the label is ``anomaly_follows``.
    """
    minute_stats = group_by_minute(
        union_by_name(rolling_prices(ticks, settings), posts)
    ).agg(
        F.max(col(DEVIATION) / col(MEAN_PRICE)).alias("swing"),
        F.max(F.abs(log(PRICE) - log(PRIOR_PRICE))).alias("move"),
        F.max(col(ANOMALY).cast("int")).alias("flagged"),
        avg(when(col(VOLUME) >= 0, log1p(VOLUME))).alias("volume"),
        count(PRICE).alias("ticks"),
        count(SCORE).alias("posts"),
        F.sum(SCORE).alias("mood"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        features = [
            coalesce(feature, lit(0.0))
            for lookback in _LOOKBACK_MINUTES
            for feature in _build_features(window.rangeBetween(1 - lookback, 0))
        ]
        future_anomaly = F.max("flagged").over(window.rangeBetween(1, HORIZON_MINUTES))
        return {
            "inputs": array(*features),
            "anomaly_follows": future_anomaly.eqNullSafe(1),
        }

    return (
        with_minute_windows(
            minute_stats,
            build_window_columns,
            before=max(_LOOKBACK_MINUTES),
            after=HORIZON_MINUTES,
        )
        .where("ticks > 0")
        .select(
            ASSET,
            bucket_start("minute").alias("minute_start"),
            "anomaly_follows",
            "inputs",
        )
    )


def _build_features(window: WindowSpec) -> list[Column]:
    """Build volatility, return, anomaly, volume, activity and sentiment features over a window."""
    post_count = F.sum("posts").over(window)
    return [
        log1p(avg("swing").over(window) / _BASELINE_VOLATILITY),
        log1p(F.max("move").over(window) / _BASELINE_VOLATILITY),
        avg("flagged").over(window),
        avg("volume").over(window),
        log1p(F.sum("ticks").over(window)),
        log1p(post_count),
        F.sum("mood").over(window) / (post_count + 1),
    ]


def train_forecaster(examples: DataFrame) -> PipelineModel:
    """Fit the forecast model.

    With single-class data it always predicts that class; with no data it predicts no anomaly.
    """
    training_data = examples.select(
        array_to_vector(col("inputs")).alias("features"),
        col("anomaly_follows").cast("double").alias("label"),
    )
    positive_rate = training_data.agg(avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        return Pipeline(stages=[regression]).fit(training_data)
    constant_predictor = SQLTransformer(
        statement=f"SELECT *, {1 - positive_rate}D calm, {positive_rate}D alarm FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=["calm", "alarm"], outputCol="probability")
    return PipelineModel([constant_predictor, assembler])


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace each example's features with the ``probability`` that an anomaly follows."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(col("inputs")))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return predictions.select(ASSET, "minute_start", "anomaly_follows", probability)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of class counts, Brier score and ROC AUC (null unless both classes occur)."""
    error = col("probability") - col("anomaly_follows").cast("double")
    bins = forecasts.groupBy(
        floor(col("probability") * _PROBABILITY_STEPS).alias("step")
    ).agg(
        count_if("anomaly_follows").alias("positives"),
        count_if(~col("anomaly_follows")).alias("negatives"),
        F.sum(error * error).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return bins.withColumn("wins", col("positives") * negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        (F.sum("squared_error") / (positives + negatives)).alias("brier_score"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
    )


def forecast_anomalies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast the five-minute anomaly probability for each asset and minute of the last day.

    The model is trained on earlier days only, and is stored with its metrics on these forecasts.
    """
    ticks = read_ticks(spark, data_dir)
    cutoff = last_landing_midnight(ticks)
    examples = materialize(
        build_minute_examples(valid_ticks(ticks), read_valid_posts(spark, data_dir))
    )
    # Avoid leakage: labels for the last minutes before the cutoff depend on data after it.
    is_training = col("minute_start") < time_literal(cutoff - HORIZON_MINUTES * MINUTE)
    model = train_forecaster(examples.where(is_training))
    forecasts = predict(
        examples.where(col("minute_start") >= time_literal(cutoff)), model
    )
    with Warehouse.at(spark, target).drafting() as draft:
        draft.save_model(FORECAST_MODEL, model)
        draft.write({FORECAST_QUALITY: Write(evaluate_forecasts(forecasts))})
    return forecasts
