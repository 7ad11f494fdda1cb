"""Tokenizer file lookup, distribution to executors, and fast byte-level BPE encoding.

A text's token ids are *packed* into one binary value of little-endian unsigned 32-bit integers.
Training loaders read it directly, and Spark can count, slice, join and hash it without Python.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickmood.llm.arrays import (
    SubstringHashes,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    slice_by_bytes,
)
from tickmood.llm.merges import MASKED_BYTES, Merges

Built = TypeVar("Built")

ID_BYTES = 4

_SLICE_BYTES = 1 << 20
_MEMO_BYTES = 24 << 20
_SLOT_BITS = 21
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 256
# Latin, Greek and Cyrillic characters that every Unicode version classifies as letters.
_LETTER = "[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώА-я]"
_PLAIN_WORD = f"^ ?{_LETTER}{{1,32}}$"


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *parts
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``build(*parts)`` and caches the result on each worker.

    The arguments are broadcast, so executors do not need the files they were loaded from.
    """
    broadcast = spark.sparkContext.broadcast({"parts": parts})

    def get_or_build() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = build(*worker_cache["parts"])
        return worker_cache["built"]

    return get_or_build


def is_plain_byte_bpe(path: str) -> bool:
    """Return whether the file defines a byte-level BPE that splits text without preprocessing."""
    if not path.endswith(".json"):
        return False
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_added_token, spec["added_tokens"]))
    )


def _is_plain_added_token(token: dict) -> bool:
    """Return whether an added token spans no word boundary and matches regardless of context."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and bool(
        re.fullmatch(r"[^\w\s.,][^\s.,]*", token["content"])
    )


def load_token_bytes(path: str) -> pa.Array:
    """Load the bytes of each token in a byte-level BPE, indexed by token id."""
    if not is_plain_byte_bpe(path):
        raise ValueError(
            f"{path} is not a byte-level BPE without normaliser and prefix space"
        )
    spec = json.loads(Path(path).read_bytes())
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    for token, token_id in spec["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(MASKED_BYTES).encode("latin-1")
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def decode_token_ids(token_bytes: pa.Array, packed_ids: pa.Array) -> pa.Array:
    """Decode each row of packed ids to text, skipping unknown ids and replacing invalid UTF-8."""
    data, row_offsets = flatten_bytes(packed_ids)
    ids = data.view("<u4")
    text_bytes, token_offsets = flatten_bytes(
        token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes)))
    )
    texts = unflatten_bytes(
        text_bytes, token_offsets[row_offsets // ID_BYTES]
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], "ByteBpe"]:
    """Return a getter for the per-worker encoder built from a byte-level BPE file."""
    definition = Path(path).read_bytes()
    token_bytes = load_token_bytes(path)
    merges = Merges(json.loads(definition)["model"])
    return cache_per_worker(spark, ByteBpe, definition, token_bytes, merges)


class ByteBpe:
    """Byte-level BPE encoder that matches the ``tokenizers`` library and caches ids per word.

    Texts are split only where the byte-level pre-tokenizer always splits, so a word's ids do not
    depend on its context. Plain alphabetic words are merged directly; words that need further
    splitting fall back to the library. The word cache is cleared when it exceeds a fixed size.
    """

    def __init__(self, definition: bytes, token_bytes: pa.Array, merges: Merges):
        self.spellings = token_bytes
        self._merges = merges
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_marker = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )
        self._widths = pc.binary_length(token_bytes).to_numpy()
        self._forget()

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text with the library, bypassing the word cache."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        encoded_batches = [
            self._encode_slice(batch) for batch in slice_by_bytes(texts, _SLICE_BYTES)
        ]
        return pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        return pc.binary_length(self.encode(texts)).to_numpy() // ID_BYTES

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        packed_ids, id_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        row_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return unflatten_bytes(packed_ids, row_offsets).cast(pa.binary())

    def _forget(self) -> None:
        self._words = self._ids = pa.array([b""])
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each distinct word's packed ids by hash, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        data, offsets = flatten_bytes(words)
        slots = (
            SubstringHashes(data).between(offsets[:-1], offsets[1:]) >> 64 - _SLOT_BITS
        )
        cache_idx = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_idx), words))
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses).cast("string"), _PLAIN_WORD)
        )
        plain_idx = misses[is_plain]
        fallback_idx = misses[~is_plain]
        new_ids = self._merges.encode(words.take(plain_idx)), self._ask(
            words.take(fallback_idx)
        )
        misses = np.concatenate([plain_idx, fallback_idx])
        cache_idx[misses] = self._places[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(ids.cast("binary") for ids in new_ids)]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses).cast("binary")])
        return self._ids.take(cache_idx)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Encode words with the library, concatenating them where it is guaranteed to re-split."""
        data, offsets = flatten_bytes(words)
        inner_offsets = offsets[1:-1]
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = (data[inner_offsets] != ord(" ")) | ~_is_visible(
            data[inner_offsets - 1]
        )
        is_boundary[::_WORDS_PER_STRING] = True
        strings = (
            unflatten_bytes(data, offsets[is_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        batches = (
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                encoding.ids for batch in batches for encoding in batch
            ),
            "<u4",
        )
        return unflatten_bytes(
            ids,
            ID_BYTES * np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets),
        )


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))


@cache
def _letter_prefix_table() -> np.ndarray:
    """Build a lookup table of whether each two-byte prefix starts with a letter."""
    prefixes = (pair.to_bytes(2).decode(errors="replace") for pair in range(1 << 16))
    return np.fromiter(map(bool, map(re.compile(_LETTER).match, prefixes)), bool)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer splits regardless of wider context."""
    prefixes = data.astype(np.uint16) << 8
    prefixes[:-1] |= data[1:]
    starts_letter = _letter_prefix_table()[prefixes]
    ends_letter = starts_letter & (data < 128)
    ends_letter[1:] |= starts_letter[:-1] & (data[:-1] >= 128)
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (_is_visible(data) | ends_letter)[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= ends_letter[:-1] & is_punctuation[1:]
    is_boundary[1:-1] |= is_newline[:-1] & starts_letter[1:]
    is_boundary[:-2] |= is_whitespace[:-1] & starts_letter[1:]
    # A letter that follows a text's trailing whitespace belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
