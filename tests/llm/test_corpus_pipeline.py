"""Tests for the pipeline that turns raw documents into packed sequences."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, count_row_values
from tests.support import to_dict_by_key, records
from tickmood.llm.steps import stored
from tickmood.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tickmood.sources.tables import literal_table
from tickmood.sources.warehouse import Warehouse


def run_stages(spark, docs, corpus_dir):
    return [
        docs := stored(stage(spark, docs, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def write_corpus(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        literal_table(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_transforms_sample_data(spark, sample_dir, library_ids):
    input_df = read_corpus_table(spark, sample_dir, "documents")
    non_toxic_df, line_deduped_df, doc_deduped_df, packed_df = run_stages(
        spark, input_df, sample_dir
    )
    assert (
        non_toxic_df.schema
        == line_deduped_df.schema
        == doc_deduped_df.schema
        == input_df.schema
    )
    labels = to_dict_by_key(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "toxic"
    )
    dropped_labels = [
        labels[doc_id]
        for doc_id in labels.keys()
        - to_dict_by_key(non_toxic_df, "doc_id", "lang").keys()
    ]
    assert (
        sum(dropped_labels) >= 0.85 * sum(labels.values())
        and dropped_labels.count(0) <= 2
    )
    lines = [
        line for row in records(line_deduped_df) for line in row["text"].split("\n")
    ]
    assert len(lines) == len(set(lines))
    assert line_deduped_df.where("n_chars <> length(text) OR text = ''").isEmpty()
    texts = to_dict_by_key(doc_deduped_df, "doc_id", "text")
    token_counts = to_dict_by_key(
        packed_df.groupBy("doc_id").sum("length"), "doc_id", "sum(length)"
    )
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_stages_handle_edge_cases_and_drop_only_expected_rows(spark, tmp_path):
    # "blorfhead" is a made-up insult used as the toxic marker.
    toxic_rows = [
        (doc_id, f"{random_text(5, doc_id)} blorfhead") for doc_id in range(100, 130)
    ]
    clean_rows = [(doc_id, random_text(8, doc_id)) for doc_id in range(200, 300)]
    long_text = random_text(50_000, 1)
    rows = [
        *EDGE_CASE_ROWS,
        *toxic_rows,
        *clean_rows,
        (20, long_text),
        (21, long_text + "!"),
        (22, long_text.upper()),
    ]
    labels = [(doc_id, 1) for doc_id, _ in toxic_rows] + [
        (doc_id, 0) for doc_id, _ in clean_rows
    ]
    input_df = documents(spark, rows)
    results = run_stages(spark, input_df, write_corpus(spark, tmp_path, labels=labels))
    assert [df.columns for df in results[:-1]] == [input_df.columns] * 3
    ids = [
        {doc_id for (doc_id,) in count_row_values(df, "doc_id")}
        for df in (input_df, *results)
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {doc_id for doc_id, _ in toxic_rows},
        {21},
        {2, 3, 22},
        set(),
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def drop_first_row(spark, docs, corpus_dir):
        return docs.orderBy("doc_id").offset(1)

    def interrupt(spark, docs, corpus_dir):
        raise InterruptedError

    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(doc_id, "a", "en", "web", 1) for doc_id in range(3)],
    )
    target = f"{tmp_path}/results"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_row), ("two", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, target)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", interrupt), ("two", drop_first_row)]
    )
    corpus_pipeline.main(["--data", corpus_dir, "--warehouse", target])
    assert count_row_values(Warehouse(spark, target).read("two"), "doc_id") == {(2,): 1}
    other_corpus_dir = write_corpus(spark, tmp_path / "other", documents=[])
    with pytest.raises(ValueError, match="holds the results"):
        corpus_pipeline.run(spark, other_corpus_dir, target)


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    assert not count_row_values(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "sequence_id"
    )
