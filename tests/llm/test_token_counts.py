"""Test token counting and the token count cache."""

from collections import Counter

from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, count_row_values
from tickmood.llm.__main__ import main
from tickmood.llm.queries import token_counts
from tickmood.llm.token_counts import count_tokens
from tickmood.llm.vocabulary import tokenizer_file


def cache_size(spark, cache_dir):
    return spark.read.parquet(str(cache_dir), recursiveFileLookup=True).count()


def test_sample_counts_match_tokenizer_library(
    spark, sample_dir, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    assert count_row_values(token_counts(spark, sample_dir), "*") == {
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 512): 1
        for doc_id, text in sample_texts.items()
    }


def test_only_distinct_cache_misses_are_encoded_and_appended(
    strained, tmp_path, library_ids
):
    old_rows = [
        *EDGE_CASE_ROWS,
        (8, random_text(100_000, 1)),
        *((n, random_text(5, n % 900)) for n in range(10, 1500)),
    ]
    new_rows = [(n, random_text(6, n % 700)) for n in range(2000, 3000)]
    for rows, cached_rows in ((old_rows, set()), (old_rows + new_rows, set(old_rows))):
        counts_df = count_tokens(
            documents(strained, rows), tokenizer_file(), str(tmp_path)
        )
        assert count_row_values(counts_df, "*") == Counter(
            (
                doc_id,
                len((text or "").encode()),
                len(library_ids(text)),
                (doc_id, text) in cached_rows,
            )
            for doc_id, text in rows
        )
        assert cache_size(strained, tmp_path) == len({text or "" for _, text in rows})


def test_cache_entries_are_isolated_by_tokenizer(spark, tmp_path):
    piece_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    word_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoders = {
        "piece_bpe_32k.model": piece_tokenizer.encode,
        "word_bpe_49k.json": lambda text: word_tokenizer.encode(
            text, add_special_tokens=False
        ),
    }
    for name, encode in encoders.items():
        counts_df = count_tokens(
            documents(spark, EDGE_CASE_ROWS), tokenizer_file(name), str(tmp_path)
        )
        expected = Counter(
            (doc_id, len(encode(text or "")), False) for doc_id, text in EDGE_CASE_ROWS
        )
        assert (
            count_row_values(counts_df, "doc_id", "n_tokens", "was_cached") == expected
        )


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, tmp_path):
    docs_df = documents(spark, [(1, " two words"), (2, "two words  ")])
    counts_df = count_tokens(docs_df, tokenizer_file(), str(tmp_path), normalise=trim)
    assert count_row_values(counts_df, "n_bytes", "n_tokens") == {(9, 2): 2}
    assert cache_size(spark, tmp_path) == 1


def test_cli_writes_counts_and_populates_cache_dir(spark, tmp_path):
    documents(spark, [(1, "two words")]).write.parquet(f"{tmp_path}/documents.parquet")
    path_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/counts"]
    main(["token_counts", *path_args, "--cache-dir", f"{tmp_path}/cache"])
    assert count_row_values(spark.read.parquet(f"{tmp_path}/counts"), "*") == {
        (1, 9, 2, False): 1
    }
    assert cache_size(spark, tmp_path / "cache") == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not count_row_values(
        count_tokens(documents(spark, []), tokenizer_file(), str(tmp_path)), "*"
    )
