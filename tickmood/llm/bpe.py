"""Byte-level BPE encoding and decoding. Long texts are split and encoded in parallel.

Encodings are merged following Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023): a
token sequence is valid if every adjacent pair is, so only tokens near a split boundary can change.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
)

from tickmood.functions.clock import floor_div
from tickmood.functions.columns import ColumnOrName
from tickmood.llm.arrays import flatten_bytes
from tickmood.llm.texts import select_document_texts
from tickmood.llm.vocabulary import (
    ID_BYTES,
    ByteBpe,
    shared_encoder,
    decode_token_ids,
    load_token_bytes,
)
from tickmood.operators.unions import union_by_name

LEAF_SIZE = 32_768

# The split pattern needs at most four characters of context on either side of a boundary.
_PATTERN_CONTEXT_BYTES = 16


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str,
    leaf_size: int = LEAF_SIZE,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and packed ``ids``, matching the ``tokenizers`` library.

    ``tokenizer_path`` points to a byte-level BPE file. No special tokens are added, and there is no
    truncation or padding. Texts over ``leaf_size`` bytes are recursively split at the midpoint
    until each leaf has at most ``leaf_size`` characters. Leaves are encoded across the cluster and
    merged pairwise by :func:`concat_encodings`. Shorter texts are encoded whole, without a shuffle.

    With ``round_trip``, the same worker also adds a ``decoded`` column (see :func:`decoded`).
    Null and empty texts produce no ids. Duplicate long rows are encoded once, but all are returned.
    """
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_path)
    result_ddl = "ids binary, decoded string" if round_trip else "ids binary"

    def with_results(batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        batch = batch.append_column("ids", ids)
        if round_trip:
            batch = batch.append_column(
                "decoded", decode_token_ids(get_encoder().spellings, ids)
            )
        return batch

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_results(
                batch.drop_columns("text"), get_encoder().encode(batch["text"])
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "ids", get_encoder().encode(batch["text"])
            )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        encodings = [
            np.frombuffer(ids.as_buffer(), "<u4")
            for ids in leaves.sort_by("leaf")["ids"]
        ]
        ids = pa.array([_concat_recursive(get_encoder(), encodings).tobytes()])
        return pa.table(
            with_results(leaves.select(["doc_id", "copies"]).to_batches()[0][:1], ids)
        )

    is_long = coalesce(octet_length("text"), lit(0)) > leaf_size
    short_df = select_document_texts(documents.where(~is_long))
    long_df = (
        _distinct_leaves(select_document_texts(documents.where(is_long)), leaf_size)
        .mapInArrow(
            encode_leaves,
            "doc_id long, digest binary, leaf int, copies int, ids binary",
        )
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, f"doc_id long, copies int, {result_ddl}")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
    )
    return union_by_name(
        short_df.mapInArrow(encode_short_texts, f"doc_id long, {result_ddl}"),
        long_df.drop("copies"),
    )


def decoded(spark: SparkSession, ids: ColumnOrName, tokenizer_path: str) -> Column:
    """Decode packed token ids to text, including special tokens. Null decodes to an empty string.

    As in ``tokenizers``, unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = spark.sparkContext.broadcast(load_token_bytes(tokenizer_path))

    @arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return decode_token_ids(broadcast_vocab.value, packed)

    return decode(ids)


def id_count(ids: ColumnOrName) -> Column:
    """Return the number of packed token ids."""
    return floor_div(octet_length(ids), ID_BYTES)


def concat_encodings(
    encoder: ByteBpe, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation.

    A window around the boundary is re-encoded and doubled in size until its prefix and suffix match
    the original tokens. The matching overlap must cover the context needed by the split pattern and
    special tokens, so that every adjacent pair in the result was encoded with its full context.
    """
    overlap = _PATTERN_CONTEXT_BYTES + encoder.longest_marker
    radius = 2 * overlap
    while True:
        start = max(0, len(left) - radius)
        stop = min(len(right), radius)
        while start > 0 and _starts_with_continuation_byte(encoder, left[start]):
            start -= 1
        while stop < len(right) and _starts_with_continuation_byte(
            encoder, right[stop]
        ):
            stop += 1
        old_ids = np.concatenate([left[start:], right[:stop]])
        new_ids = encoder.encode_one(
            str(flatten_bytes(encoder.spellings.take(old_ids))[0], "utf-8")
        )
        left_matches = start == 0 or np.array_equal(
            new_ids[:overlap], old_ids[:overlap]
        )
        right_matches = stop == len(right) or np.array_equal(
            new_ids[-overlap:], old_ids[-overlap:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new_ids, right[stop:]])
        radius *= 2


def _distinct_leaves(texts: DataFrame, leaf_size: int) -> DataFrame:
    """Return one row per ``leaf`` of each distinct row, with its text ``digest`` and ``copies``."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                leaves = list(_split_into_leaves(text.as_py(), leaf_size))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row : row + 1],
                        "digest": [hashlib.sha256(text.as_buffer()).digest()],
                        "leaves": pa.array([leaves], pa.list_(text.type)),
                    }
                )

    return (
        texts.mapInArrow(
            split_texts, "doc_id long, digest binary, leaves array<string>"
        )
        .select("doc_id", "digest", posexplode("leaves").alias("leaf", "text"))
        .groupBy("doc_id", "digest", "leaf", "text")
        .agg(count("*").cast("int").alias("copies"))
    )


def _split_into_leaves(text: str, leaf_size: int) -> Iterator[str]:
    if len(text) <= leaf_size:
        yield text
    else:
        yield from _split_into_leaves(text[: len(text) // 2], leaf_size)
        yield from _split_into_leaves(text[len(text) // 2 :], leaf_size)


def _concat_recursive(encoder: ByteBpe, encodings: Sequence[np.ndarray]) -> np.ndarray:
    if len(encodings) == 1:
        return encodings[0]
    halves = encodings[: len(encodings) // 2], encodings[len(encodings) // 2 :]
    return concat_encodings(
        encoder, *(_concat_recursive(encoder, half) for half in halves)
    )


def _starts_with_continuation_byte(encoder: ByteBpe, token_id: int) -> bool:
    return encoder.spellings[token_id].as_py()[0] & 0xC0 == 0x80
