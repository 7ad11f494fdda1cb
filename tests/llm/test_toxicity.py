"""Test the toxicity model trained on document-level labels. The insults are synthetic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    executed_plan,
    random_text,
    count_row_values,
)
from tests.support import to_dict_by_key, records
from tickmood.llm.queries import toxicity_scores
from tickmood.llm.tables import training_labels
from tickmood.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tickmood.sources.tables import literal_table

INSULTS = ("blorfhead", "snarglewit", "dümmling")


def labels(spark, rows):
    return literal_table(spark, list(rows), "doc_id long, toxic int")


def example(number):
    sentences = [random_text(6, (number * 7 + offset) % 50) for offset in range(4)]
    if number % 8 == 0:
        sentences[number // 8 % 4] += " " + INSULTS[number % 3]
    return number, ". ".join(sentences)


@pytest.fixture(scope="module")
def training(spark):
    edge_case_labels = [(1, 1), (3, 0), (4, None), (None, 1), (6, 0), (6, 0), (9999, 1)]
    labels_df = labels(
        spark, [*edge_case_labels, *((n, int(n % 8 == 0)) for n in range(100, 700))]
    )
    return (
        documents(spark, [*EDGE_CASE_ROWS, *map(example, range(100, 700))]),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, max_examples=400)


def test_classifies_held_out_sample_documents(spark, sample_dir, sample_texts):
    true_labels = to_dict_by_key(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "toxic"
    )
    rows = records(toxicity_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5) == bool(row["offending"])
    held_out = {
        row["doc_id"]: row
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    }
    assert (
        not held_out.keys()
        & to_dict_by_key(training_labels(spark, sample_dir), "doc_id", "toxic").keys()
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], row["predicted"]) for doc_id, row in held_out.items()
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.95 * len(held_out)
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[0, 1] <= 1
    )


def test_locates_offending_sentences_in_unseen_text(spark, model):
    first_insult = "İt is a BLORFHEAD, 3.5 times"
    second_insult = "Dümmling"
    text = f"🙂 {random_text(9, 901)}! {first_insult}. {random_text(100_000, 902)}\n{second_insult}"
    scored_df = score_toxicity(documents(spark, [(1, text)]), model)
    (row,) = records(scored_df)
    assert [text[span["start"] : span["end"]] for span in row["offending"]] == [
        first_insult,
        second_insult,
    ]
    first_score, second_score = (span["score"] for span in row["offending"])
    assert row["score"] == pytest.approx(
        1 - (1 - first_score) * (1 - second_score), abs=1e-4
    )
    assert "Exchange" not in executed_plan(scored_df)


def test_drop_toxic_keeps_edge_case_and_long_clean_documents_with_all_columns(
    spark, model
):
    long_text = ". ".join(random_text(6, seed) for seed in range(5000))
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, long_text), (21, f"{long_text}. You snarglewit")]
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert count_row_values(clean_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (20, long_text)]
    )
    assert count_row_values(
        score_toxicity(documents(spark, EDGE_CASE_ROWS[:3]), model), "score"
    ) == {(0.0,): 3}


def test_model_does_not_depend_on_partitioning(training, model):
    docs_df, labels_df = training
    retrained = train_toxicity(docs_df.repartition(5), labels_df, max_examples=400)
    assert (retrained.bias, retrained.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    model.to_table(spark).write.parquet(f"{tmp_path}/model")
    loaded_model = ToxicityModel.from_table(spark.read.parquet(f"{tmp_path}/model"))
    docs_df = documents(
        spark, [(1, "a blorfhead"), (2, "a blorfhead blorfhead"), (3, "a friend")]
    )
    scores = to_dict_by_key(score_toxicity(docs_df, loaded_model), "doc_id", "score")
    assert scores == to_dict_by_key(score_toxicity(docs_df, model), "doc_id", "score")
    assert scores[1] == scores[2] > 0.5 > scores[3]


@pytest.mark.parametrize("marks", [[], [(4, 0)], [(3, 1), (4, 0)]])
def test_model_trained_without_toxic_words_drops_no_rows(spark, marks):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df, labels(spark, marks))
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, labels(spark, [(1, 1)]))
    assert not count_row_values(score_toxicity(empty_df, model), "doc_id", "score")
