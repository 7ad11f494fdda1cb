"""MinHash LSH candidate generation: find lines that share a band with another line.

Each line has many band keys, and nearly all are unique in the corpus. Shuffling one row per key
would cost more than shuffling the text, so keys are packed into blocks of 12-byte entries. The high
32 bits of a key determine its ``route``, a logical partition that is processed by a single task.

A bucket with many members in one batch is a *hot key* and may be far too large for one task. Those
members are already known to share a bucket, so they are salted to spread the load. A *placeholder*
stays on the unsalted route so that members from other batches are not dropped as singletons.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from xxhash import xxh64_intdigest

from tickmood.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    coalesce_arrays,
    slice_by_bytes,
    run_offsets,
)
from tickmood.llm.minhash import LineSimilarity
from tickmood.llm.steps import stored
from tickmood.llm.texts import select_document_texts
from tickmood.session import session_setting
from tickmood.settings import shuffle_partitions

# Must match Spark's xxhash64 seed so that Python and Spark compute the same tag for a line.
_SPARK_SEED = 42
_ROUTES_PER_PARTITION = 8
_SORT_BATCH_BYTES = 4 << 20
_SIGNATURE_BATCH_BYTES = 1 << 17
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("tag", "<i8")])

_HOT_KEY_THRESHOLD = 8
_PLACEHOLDER_TAG = 0

# A retried task may receive its rows in a different order and find different hot keys. This
# setting makes Spark detect the mismatch and also retry the tasks that read the first attempt.
_RETRY_ON_MISMATCH_CONF = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)


def find_candidate_buckets(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``bucket`` and ``tag`` (line ``xxhash64``) of each member of a multi-line bucket.

    Near-duplicates share most bands, so buckets with identical members are deduplicated.
    """
    num_partitions = shuffle_partitions(documents.sparkSession)

    def build_signature_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _compute_line_signatures(batch["text"], similarity)
        )
        for signatures in coalesce_arrays(chunks, _SORT_BATCH_BYTES):
            yield _route_lines(signatures, num_partitions * _ROUTES_PER_PARTITION)

    texts = select_document_texts(documents).select("text")
    blocks = texts.mapInArrow(
        build_signature_blocks, "route long, salt long, block binary"
    )
    partition = pmod(col("route").bitwiseXOR(col("salt")), lit(num_partitions)).cast(
        "int"
    )
    partitioned = blocks.withColumn("partition", partition).repartitionById(
        num_partitions, "partition"
    )
    grouped = partitioned.groupBy("partition", "route", "salt")
    with session_setting(documents.sparkSession, _RETRY_ON_MISMATCH_CONF, True):
        return stored(
            grouped.applyInArrow(
                _extract_bucket_members, "bucket long, tag long"
            ).distinct()
        )


def _compute_line_signatures(
    texts: pa.Array, similarity: LineSimilarity
) -> Iterator[np.ndarray]:
    """Yield arrays of ``[tag, *band_keys]``, one row per distinct line with at least one shingle."""
    lines = pc.unique(pc.split_pattern(texts, "\n").flatten())
    lines = lines.filter(
        pc.greater_equal(pc.utf8_length(lines), similarity.shingle_chars)
    )
    for chunk in slice_by_bytes(lines, _SIGNATURE_BATCH_BYTES):
        data, offsets = flatten_bytes(chunk)
        view, spans = memoryview(data), pairwise(offsets.tolist())
        tags = np.fromiter(
            (xxh64_intdigest(view[a:b], _SPARK_SEED) for a, b in spans), np.uint64
        )
        yield np.column_stack([tags, similarity.band_keys(chunk)])


def _route_lines(signatures: np.ndarray, num_routes: int) -> pa.RecordBatch:
    """Pack signatures into blocks by route, salting hot keys and leaving a placeholder for each."""
    tags, unique_indices = np.unique(signatures[:, 0].view(np.int64), return_index=True)
    keys = signatures[unique_indices, 1:]
    order = np.argsort(keys, axis=None)
    tags = tags[order // keys.shape[1]]
    keys = keys.ravel()[order]
    offsets = run_offsets(keys)
    is_hot = np.repeat(np.diff(offsets) >= _HOT_KEY_THRESHOLD, np.diff(offsets))
    is_unsalted = ~is_hot
    is_unsalted[offsets[:-1]] = True
    unsalted = _pack_blocks(
        keys[is_unsalted],
        np.where(is_hot, _PLACEHOLDER_TAG, tags)[is_unsalted],
        num_routes,
        salt=0,
    )
    salted = _pack_blocks(keys[is_hot], tags[is_hot], num_routes, salt=tags.sum() | 1)
    return pa.concat_batches([unsalted, salted])


def _pack_blocks(
    keys: np.ndarray, tags: np.ndarray, num_routes: int, salt: int
) -> pa.RecordBatch:
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["key"], entries["tag"] = keys, tags
    route = ((keys >> 32) * num_routes >> 32).view(np.int64)
    offsets = run_offsets(route)
    packed = unflatten_bytes(
        entries.view(np.uint8), _ENTRY_DTYPE.itemsize * offsets
    ).cast(pa.binary())
    salts = np.full(len(packed), salt)
    return pa.record_batch(
        {"route": route[offsets[:-1]], "salt": salts, "block": packed}
    )


def _extract_bucket_members(blocks: pa.Table) -> pa.Table:
    """Return one route's multi-line buckets. Complete buckets derive their id from their members."""
    route = blocks["route"][0].as_py()
    salt = blocks["salt"][0].as_py()
    entries = flatten_bytes(blocks["block"].combine_chunks())[0].view(_ENTRY_DTYPE)
    entries = _drop_singletons(entries.take(np.argsort(entries["key"])))
    entries = entries.take(np.lexsort([entries["tag"], entries["key"]]))
    entries = _drop_singletons(entries.take(run_offsets(entries)[:-1]))
    tags = entries["tag"]
    offsets = run_offsets(entries["key"])
    starts = offsets[:-1]
    is_partial = np.logical_or.reduceat(tags == _PLACEHOLDER_TAG, starts) | bool(salt)
    key_based_ids = entries["key"][starts].astype(np.int64) | route << 32
    bucket_ids = np.where(is_partial, key_based_ids, np.add.reduceat(tags, starts))
    is_line = tags != _PLACEHOLDER_TAG
    return pa.table(
        {
            "bucket": np.repeat(bucket_ids, np.diff(offsets))[is_line],
            "tag": tags[is_line],
        }
    )


def _drop_singletons(entries: np.ndarray) -> np.ndarray:
    """Drop entries whose key occurs only once. The input must be sorted by key."""
    sizes = np.diff(run_offsets(entries["key"]))
    return entries[np.repeat(sizes > 1, sizes)]
