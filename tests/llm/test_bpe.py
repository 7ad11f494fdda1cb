"""Tests that BPE encoding and decoding match the tokenizers library."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    packed,
    random_text,
    count_row_values,
)
from tickmood.llm import vocabulary
from tickmood.llm.bpe import concat_encodings, decoded, encode_texts
from tickmood.llm.queries import bpe_round_trip
from tickmood.llm.vocabulary import shared_encoder, tokenizer_file
from tickmood.sources.tables import literal_table

FRAGMENTS = [
    *" \n\t.,'!as0é🙂  ",
    "'ll",
    "the",
    " of",
    "<|endoftext|>",
    "<|endoftext",
    "|>",
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301])
)
TRICKY_TEXTS = st.lists(RUNS | st.text(max_size=3), max_size=20).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return shared_encoder(spark, tokenizer_file())()


def test_sample_digests_match_library(spark, sample_dir, sample_texts, library_ids):
    def compute_digests(text):
        ids = library_ids(text)
        return (
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = {
        (doc_id, *compute_digests(text)): 1 for doc_id, text in sample_texts.items()
    }
    assert count_row_values(bpe_round_trip(spark, sample_dir), "*") == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    expected = [packed(library_ids(text)) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abest éßΩя×\n.", max_size=40), max_size=8))
def test_alphabetic_word_merges_match_library(encoder, library_ids, texts):
    expected = [packed(library_ids(text)) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_no_character_is_misclassified_as_letter(encoder, library_ids):
    text = "".join(
        "the{0}s  {0}{0}.\n\n{0}  ".format(chr(code_point))
        for code_point in range(0x800)
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [packed(library_ids(text))]


def test_cache_eviction_does_not_change_encoding(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 1000)
    for seed in (1, 2, 1):
        text = random_text(500, seed)
        assert encoder.encode(pa.array([text])).to_pylist() == [
            packed(library_ids(text))
        ]


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS, st.floats(0, 1), st.booleans())
def test_concat_encodings_matches_full_text_at_any_split(
    encoder, library_ids, text, split_fraction, padded
):
    split_index = round(split_fraction * len(text))
    padding = random_text(60, 1) * padded
    left = padding + text[:split_index]
    right = text[split_index:] + padding
    concatenated = concat_encodings(
        encoder, encoder.encode_one(left), encoder.encode_one(right)
    )
    assert concatenated.tolist() == library_ids(left + right)


@pytest.mark.parametrize("leaf_size, words", [(7, 500), (32_768, 150_000)])
def test_edge_case_and_long_texts_round_trip_exactly(
    spark, library_ids, leaf_size, words
):
    unsplittable_texts = [
        "a" * (7 * words + 1),
        "🙂" * words,
        "\n" * words + "x",
        "<|endoftext|>" * 99,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((None, text) for text in unsplittable_texts),
        *[(20, random_text(words, 2))] * 2,
    ]
    encoded_df = encode_texts(
        documents(spark, rows), tokenizer_file(), leaf_size, round_trip=True
    )
    actual = count_row_values(encoded_df, "doc_id", "ids", "decoded")
    assert actual == Counter(
        (doc_id, packed(library_ids(text)), text or "") for doc_id, text in rows
    )


def test_decoding_invalid_ids_matches_library(spark, library, library_ids):
    invalid_sequences = [
        [],
        library_ids("🙂")[:1] + [64],
        [50_256, 60_000, 65],
        list(range(100, 300)),
    ]
    ids_df = literal_table(
        spark, [*zip([*map(packed, invalid_sequences), None])], "ids binary"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in invalid_sequences
    ] + [""]
    assert count_row_values(ids_df, decoded(spark, "ids", tokenizer_file())) == Counter(
        zip(expected)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    encoded_df = encode_texts(documents(spark, []), tokenizer_file())
    assert not count_row_values(
        encoded_df, "doc_id", decoded(spark, "ids", tokenizer_file())
    )
