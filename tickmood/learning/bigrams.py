"""Sentiment scoring with smoothed bigram counts, for feeds that have no pretrained model.

A base model is trained on all texts, labelled or not. It is the prior for two adapted models,
one bullish and one bearish, in which each post is weighted by the magnitude of its score
(count merging; Bacchiani and Roark, "Unsupervised language model adaptation", 2003). A text's
``evidence`` is its normalized log-likelihood ratio (LLR) under the two models, and a linear
calibration maps that to a score.

The model is a single table of all observed unigrams and bigrams. A unigram row holds its LLR, and
a bigram row holds the adjustment for its context. The most frequent terms make up most of any
text, so they are broadcast and aggregated map-side. Only occurrences of other terms are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    regr_intercept,
    regr_slope,
    size,
    when,
    xxhash64,
)

from tickmood.functions.clock import time_literal
from tickmood.functions.columns import clip_symmetric, evaluate_once
from tickmood.functions.text import words
from tickmood.models.staging import (
    has_valid_score,
    last_landing_midnight,
    read_posts,
    valid_score,
)
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, LANDED, SEQ, TEXT, TIME
from tickmood.scratch import materialize
from tickmood.settings import max_broadcast_rows
from tickmood.sources.tables import ensure_min_partitions
from tickmood.sources.warehouse import Draft, Release, Warehouse, Write

TERM_RATIOS = "bigram_model_terms"

_CALIBRATION = "bigram_model_calibration"
_SENTIMENT_LABELS = ("bullish", "bearish")
_POST_COLUMNS = (SEQ, ASSET, TIME, "given_score")

# Pseudo-counts that smooth each class toward the base model, and each context toward its class.
_BASE_WEIGHT = 2000.0
_BACKOFF_WEIGHT = 200.0


def fit_bigram_model(draft: Draft, posts: DataFrame) -> None:
    """Fit the model on staged posts and store it in a draft."""
    bigram_counts = materialize(
        _with_bigrams(posts)
        .select("given_score", inline("pairs"))
        .groupBy("previous", "word")
        .agg(
            count("*").alias("seen"),
            F.sum(greatest(col("given_score"), lit(0.0))).alias("bullish"),
            F.sum(greatest(-col("given_score"), lit(0.0))).alias("bearish"),
        )
    )
    draft.write({TERM_RATIOS: Write(_compute_term_ratios(bigram_counts))})
    calibration = _compute_normalized_llr(posts.where(has_valid_score()), draft).agg(
        regr_slope("given_score", "evidence").alias("slope"),
        regr_intercept("given_score", "evidence").alias("intercept"),
    )
    draft.progress[_CALIBRATION] = calibration.fillna(0.0).first().asDict()


def score_texts(posts: DataFrame, release: Release) -> DataFrame:
    """Score each staged post's full text with the stored model, as ``model_score`` in [-1, 1]."""
    calibration = release.progress[_CALIBRATION]
    score = clip_symmetric(
        calibration["intercept"] + calibration["slope"] * col("evidence"), 1.0
    )
    return (
        _compute_normalized_llr(posts, release)
        .withColumn("model_score", score)
        .drop("evidence")
    )


def _with_bigrams(posts: DataFrame) -> DataFrame:
    """Return each post with ``pairs``, an array of its ``(previous, word)`` bigrams."""
    tokens = col("word")
    previous_tokens = F.slice(array_prepend(tokens, ""), 1, size(tokens)).alias(
        "previous"
    )
    tokenized = evaluate_once(
        posts.withColumn("given_score", valid_score()), word=words(TEXT)
    )
    return tokenized.select(
        *_POST_COLUMNS, arrays_zip(previous_tokens, tokens).alias("pairs")
    )


def _compute_term_ratios(bigram_counts: DataFrame) -> DataFrame:
    """Compute each term's count (``seen``) and contribution to the ``net`` and ``gross`` LLR."""
    totals = (
        bigram_counts.agg(
            *[F.sum(name).alias(name) for name in ("seen", *_SENTIMENT_LABELS)]
        )
        .fillna(0)
        .first()
    )

    def estimate_unigram_prob(label: str) -> Column:
        base_prob = F.sum("seen") / totals["seen"]
        return (F.sum(label) + _BASE_WEIGHT * base_prob) / (
            totals[label] + _BASE_WEIGHT
        )

    def estimate_bigram_prob(label: str) -> Column:
        smoothed_count = col(label) + _BACKOFF_WEIGHT * col(f"{label}_word")
        return smoothed_count / (col(f"{label}_context") + _BACKOFF_WEIGHT)

    unigram_probs = [
        estimate_unigram_prob(label).alias(f"{label}_word")
        for label in _SENTIMENT_LABELS
    ]
    unigrams = materialize(
        bigram_counts.groupBy("word").agg(
            F.sum("seen").alias("seen_word"), *unigram_probs
        )
    )
    context_counts = materialize(
        bigram_counts.groupBy("previous").agg(
            *[F.sum(label).alias(f"{label}_context") for label in _SENTIMENT_LABELS]
        )
    )
    unigram_llr = log(col("bullish_word") / col("bearish_word"))
    bigram_llr = log(estimate_bigram_prob("bullish") / estimate_bigram_prob("bearish"))
    unigram_terms = unigrams.select(
        xxhash64("word"), "seen_word", unigram_llr, F.abs(unigram_llr)
    )
    llr_deltas = bigram_llr - unigram_llr, F.abs(bigram_llr) - F.abs(unigram_llr)
    bigram_stats = bigram_counts.join(unigrams, "word").join(context_counts, "previous")
    bigram_terms = bigram_stats.select(
        xxhash64("previous", "word"), "seen", *llr_deltas
    )
    return union_by_name(
        *[
            terms.toDF("term", "seen", "net", "gross")
            for terms in (unigram_terms, bigram_terms)
        ]
    )


def _explode_terms(posts: DataFrame) -> DataFrame:
    """Explode posts to one row per ``term`` occurrence. A post with no words gets one null term."""
    terms = array(xxhash64("word"), xxhash64("previous", "word"))
    return (
        _with_bigrams(posts)
        .select(*_POST_COLUMNS, inline_outer("pairs"))
        .select(
            *_POST_COLUMNS,
            explode_outer(when(col("word").isNotNull(), terms)).alias("term"),
        )
    )


def _split_by_frequency(ratios: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split terms into the most frequent that fit the broadcast limit and the rest, if any."""
    if "seen" not in ratios.columns:
        # If the model was stored without counts, treat all terms as equally frequent.
        ratios = ratios.withColumn("seen", lit(1))
    row_budget = max_broadcast_rows(ratios.sparkSession)
    # Safe to collect: the number of distinct frequencies is O(sqrt(training tokens)).
    for frequency, term_count in sorted(
        ratios.groupBy("seen").count().collect(), reverse=True
    ):
        row_budget -= term_count
        if row_budget < 0:
            return ratios.where(col("seen") > frequency), ratios.where(
                col("seen") <= frequency
            )
    return ratios, None


def _compute_normalized_llr(posts: DataFrame, release: Release) -> DataFrame:
    """Compute each post's net LLR, normalized by its gross LLR so length does not inflate it."""
    frequent_terms, rare_terms = _split_by_frequency(release.read(TERM_RATIOS))
    occurrences = _explode_terms(posts)
    scored_terms = occurrences.join(broadcast(frequent_terms), "term", "left")
    if rare_terms is not None:
        unmatched = occurrences.where("term IS NOT NULL").join(
            broadcast(frequent_terms), "term", "left_anti"
        )
        scored_terms = union_by_name(
            scored_terms, unmatched.join(rare_terms, "term", "left")
        )
    normalized_llr = coalesce(F.sum("net") / (F.sum("gross") + 1), lit(0.0))
    return scored_terms.groupBy(*_POST_COLUMNS).agg(normalized_llr.alias("evidence"))


def score_posts_with_bigram_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a bigram model on posts before the last landing date, store it, and score all posts."""
    posts = read_posts(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    training_posts = posts.where(
        col(LANDED) < time_literal(last_landing_midnight(posts))
    )
    with warehouse.drafting() as draft:
        fit_bigram_model(draft, ensure_min_partitions(training_posts))
    return score_texts(ensure_min_partitions(posts), warehouse.current())
