"""Sentiment scoring from post text alone, using ridge regression on hashed word counts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col

from tickmood.functions.clock import time_literal
from tickmood.functions.columns import clip_symmetric
from tickmood.functions.text import words_with_negation
from tickmood.models.staging import (
    has_valid_score,
    last_landing_midnight,
    read_posts,
    valid_score,
)
from tickmood.schemas import LANDED, SCORE, SEQ, TEXT
from tickmood.scratch import materialize
from tickmood.sources.tables import ensure_min_partitions
from tickmood.sources.warehouse import Release, Warehouse

POST_SCORER = "post_scorer"

# Appended to every post, so that an empty text still has a feature.
_BIAS_TOKEN = "<post>"
_SOLVER = {"solver": "l-bfgs", "maxIter": 40, "tol": 1e-4}


def train_scorer(
    posts: DataFrame, num_features: int = 2**18, l2_penalty: float = 0.25
) -> PipelineModel:
    """Fit the model to the staged posts that have a text and a valid score.

    Every word, however rare, is hashed to one of ``num_features`` buckets. ``l2_penalty`` shrinks
    the weights of rare words toward 0. With no training examples, the model always predicts 0.
    """
    labelled = _with_words(posts.where(col(TEXT).isNotNull() & has_valid_score()))
    examples = materialize(labelled.select("words", SCORE))
    count = examples.count()
    if count == 0:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(
            labelCol=SCORE,
            regParam=l2_penalty / count,
            standardization=False,
            **_SOLVER
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_posts(posts: DataFrame, release: Release) -> DataFrame:
    """Add the stored model's ``predicted_score`` to staged posts, in batch or streaming mode."""
    predictions = PipelineModel.load(release.model_folder(POST_SCORER)).transform(
        _with_words(posts)
    )
    return predictions.select(
        *posts.columns, clip_symmetric("prediction", 1.0).alias("predicted_score")
    )


def _with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn(
        "words", array_append(words_with_negation(TEXT), _BIAS_TOKEN)
    )


def learn_post_sentiment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on the earlier landing dates, store the model, and score the last date's posts."""
    warehouse = Warehouse.at(spark, target)
    posts = read_posts(spark, data_dir)
    is_training = col(LANDED) < time_literal(last_landing_midnight(posts))
    with warehouse.drafting() as draft:
        draft.save_model(
            POST_SCORER, train_scorer(ensure_min_partitions(posts.where(is_training)))
        )
    latest_posts = ensure_min_partitions(
        posts.where(~is_training & col(TEXT).isNotNull())
    )
    return score_posts(latest_posts, warehouse.current()).select(
        SEQ, valid_score().alias("given_score"), "predicted_score"
    )
