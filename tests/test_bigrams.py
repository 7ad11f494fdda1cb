"""Test scoring with a bigram model that is too large to broadcast in full."""

import pytest

from tests.support import assert_same_table, post, write_tables
from tickmood.learning.bigrams import (
    TERM_RATIOS,
    score_posts_with_bigram_model,
    score_texts,
)
from tickmood.models.staging import read_posts
from tickmood.settings import MAX_BROADCAST_ROWS
from tickmood.sources.warehouse import Warehouse, Write

# Synthetic data: each training post has 40 shared words, a sentiment word and a unique word.
SHARED_TEXT = " ".join(f"shared{index}" for index in range(40))
TRAINING_POSTS = [
    post(
        seq,
        0,
        0.8 * (-1) ** seq,
        text=f"{SHARED_TEXT} {('up', 'down')[seq % 2]} own{seq}",
    )
    for seq in range(200)
]
NEW_TEXTS = ["up own0 up own0", "own1", "unheard down", "unheard", "", None]
NEW_POSTS = [
    post(seq, 86_400, None, None, text) for seq, text in enumerate(NEW_TEXTS, 200)
]


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    """Train the model and return the data directory, warehouse root and full-model scores."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("posts"), raw_sentiment=TRAINING_POSTS + NEW_POSTS
    )
    warehouse_root = str(tmp_path_factory.mktemp("model"))
    return (
        data_dir,
        warehouse_root,
        score_posts_with_bigram_model(spark, data_dir, warehouse_root).toArrow(),
    )


def session_with_broadcast_limit(spark, max_rows):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS, max_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_plan_metrics(plan, node_name, metric_name):
    """Yield the metric value of each node named ``node_name`` in an executed plan."""
    if plan.nodeName() == node_name:
        yield plan.metrics().apply(metric_name).value()
    for index in range(plan.children().size()):
        yield from get_plan_metrics(
            plan.children().apply(index), node_name, metric_name
        )


@pytest.mark.parametrize("room, rows_per_post", [(1000, 1), (100, 7)])
def test_frequent_term_occurrences_are_not_shuffled(
    spark, learned, room, rows_per_post
):
    data_dir, warehouse_root, _ = learned
    session = session_with_broadcast_limit(spark, room)
    scored_df = score_texts(
        read_posts(session, data_dir), Warehouse(session, warehouse_root).current()
    )
    post_count = len(scored_df.collect())
    plan = scored_df._jdf.queryExecution().executedPlan()
    assert post_count == len(TRAINING_POSTS + NEW_POSTS)
    assert (
        sum(get_plan_metrics(plan, "Exchange", "shuffleRecordsWritten"))
        <= rows_per_post * post_count
    )
    assert 0 < max(get_plan_metrics(plan, "BroadcastExchange", "numOutputRows")) <= room


@pytest.mark.parametrize("room", [0, 80, 100])
def test_scores_do_not_depend_on_broadcast_limit(spark, learned, room):
    data_dir, warehouse_root, expected = learned
    session = session_with_broadcast_limit(spark, room)
    scored_df = score_texts(
        read_posts(session, data_dir), Warehouse(session, warehouse_root).current()
    )
    assert_same_table(scored_df, expected)


@pytest.mark.parametrize("room", [100, 1000])
def test_model_without_term_counts_gives_same_scores(spark, learned, tmp_path, room):
    data_dir, warehouse_root, expected = learned
    session = session_with_broadcast_limit(spark, room)
    model = Warehouse(session, warehouse_root).current()
    with Warehouse(session, str(tmp_path)).drafting() as draft:
        draft.progress.update(model.progress)
        draft.write({TERM_RATIOS: Write(model.read(TERM_RATIOS).drop("seen"))})
        assert_same_table(score_texts(read_posts(session, data_dir), draft), expected)
