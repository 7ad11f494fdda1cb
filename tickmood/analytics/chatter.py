"""Analytics on staged posts: sentiment, mentions, lexicon scores, reposts and frequent words."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from tickmood.functions.clock import to_utc_date
from tickmood.functions.columns import round_for_comparison
from tickmood.functions.measures import sentiment_label
from tickmood.functions.text import NEGATION_MARK, words, words_with_negation
from tickmood.models.staging import (
    has_valid_score,
    has_asset_and_time,
    read_post_texts,
    read_posts,
    valid_posts,
    valid_score,
)
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ASSET,
    EVENT_DATE,
    SCORE,
    SENTIMENT_LEXICON,
    SEQ,
    SOURCE,
    TEXT,
    TIME,
    TRACKED_ASSETS,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import read_table

ROLLUP_GRAINS = {
    "asset_date_source": (ASSET, EVENT_DATE, SOURCE),
    "asset_date": (ASSET, EVENT_DATE),
    "asset": (ASSET,),
    "source": (SOURCE,),
    "all": (),
}

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14

# Tracking this many words limits the error of each count to about 0.02% of all occurrences.
_TRACKED_WORDS = 10_000


def roll_up_sentiment(posts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate valid posts into counts, mean score and label at each of ``ROLLUP_GRAINS``."""
    keys = (ASSET, EVENT_DATE, SOURCE)
    count_cols = ("posts", "bullish_posts", "bearish_posts")
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            *[when(lit(key in grain_keys), col(key)).alias(key) for key in keys],
        )
        for grain, grain_keys in ROLLUP_GRAINS.items()
    ]
    base_aggregates = (
        valid_posts(posts)
        .withColumn(EVENT_DATE, to_utc_date(TIME))
        .groupBy(*keys)
        .agg(
            count("*").alias("posts"),
            count_if(col(SCORE) > settings.neutral_band).alias("bullish_posts"),
            count_if(col(SCORE) < -settings.neutral_band).alias("bearish_posts"),
            F.sum(SCORE).alias("total_score"),
        )
    )
    return (
        base_aggregates.select(
            inline(array(*grouping_sets)), *count_cols, "total_score"
        )
        .groupBy("grain", *keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            (F.sum("total_score") / F.sum("posts")).alias("mean_score"),
        )
        .withColumn(
            "label", sentiment_label(round_for_comparison("mean_score"), settings)
        )
    )


def count_mentions(posts: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Count posts per asset tag that contain each tracked asset's keyword as a whole word."""
    keywords = tracked_assets.select(lower("keyword"), "ticker").toDF(
        "word", "mentioned_ticker"
    )
    return (
        posts.where(col(ASSET).isNotNull())
        .select(
            col(ASSET).alias("asset_tag"),
            valid_score().alias(SCORE),
            explode(array_distinct(words(TEXT))).alias("word"),
        )
        .join(keywords, "word")
        .groupBy("asset_tag", "mentioned_ticker")
        .agg(count("*").alias("posts"), avg(SCORE).alias("mean_score"))
        .withColumn("is_own_asset", col("asset_tag") == col("mentioned_ticker"))
    )


def score_with_lexicon(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each post by its mean lexicon valence, negated after "not"; 0 if no term matches."""
    negated_terms = lexicon.select(concat(lit(NEGATION_MARK), "term"), -col("valence"))
    base_terms = lexicon.where(~col("term").startswith(NEGATION_MARK)).select(
        "term", "valence"
    )
    text_score = coalesce(avg("valence"), lit(0.0))
    return (
        posts.withColumn("term", explode_outer(words_with_negation(TEXT)))
        .join(
            union_by_name(base_terms, negated_terms.toDF("term", "valence")),
            "term",
            "left",
        )
        .groupBy(SEQ, ASSET)
        .agg(
            count("valence").alias("hits"),
            text_score.alias("text_score"),
            (text_score - F.max(valid_score())).alias("score_gap"),
        )
    )


def estimate_distinct_texts(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct texts per asset and date, per asset and overall."""
    daily = (
        posts.where(has_asset_and_time() & col(TEXT).isNotNull())
        .groupBy(ASSET, to_utc_date(TIME).alias(EVENT_DATE))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg(xxhash64(TEXT), _SKETCH_PRECISION).alias("sketch"),
        )
    )
    post_count = coalesce(F.sum("posts"), lit(0))
    approx_distinct = least(hll_sketch_estimate(hll_union_agg("sketch")), post_count)
    aggregates = [post_count.alias("posts"), approx_distinct.alias("distinct_texts")]
    per_asset = daily.groupingSets([[ASSET, EVENT_DATE], [ASSET]], ASSET, EVENT_DATE)
    return union_by_name(per_asset.agg(*aggregates), daily.agg(*aggregates))


def estimate_frequent_words(
    posts: DataFrame, min_share: float = 0.0045, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find words with an estimated share of at least ``min_share`` per date and sentiment label.

    Each task shuffles one fixed-size sketch per group, regardless of vocabulary size.
    """
    k = lit(math.ceil(1.1 / min_share))
    top_words = call_function("approx_top_k", col("word"), k, lit(_TRACKED_WORDS))
    return (
        posts.where(col(TIME).isNotNull() & has_valid_score())
        .withColumns(
            {EVENT_DATE: to_utc_date(TIME), "label": sentiment_label(SCORE, settings)}
        )
        .select(EVENT_DATE, "label", explode(words(TEXT)).alias("word"))
        .groupBy(EVENT_DATE, "label")
        .agg(top_words.alias("top"), count("*").alias("total_words"))
        .select(
            EVENT_DATE,
            "label",
            inline("top").alias("word", "occurrences"),
            "total_words",
        )
        .where(col("occurrences") >= min_share * col("total_words"))
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over the full history by asset, day and source, with subtotals."""
    return roll_up_sentiment(read_posts(spark, data_dir))


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count asset mentions per tag, to audit tagging and find co-mentioned assets."""
    tracked_assets = read_table(spark, data_dir, TRACKED_ASSETS)
    return count_mentions(read_post_texts(spark, data_dir), tracked_assets)


def lexicon_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post's text with the lexicon and report the difference from its source score."""
    lexicon = read_table(spark, data_dir, SENTIMENT_LEXICON)
    return score_with_lexicon(read_post_texts(spark, data_dir), lexicon)


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post texts per asset and day, with totals, to measure reposting."""
    return estimate_distinct_texts(read_posts(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words per day and sentiment: all with at least a 0.5% share, none below 0.4%."""
    return estimate_frequent_words(read_post_texts(spark, data_dir))
