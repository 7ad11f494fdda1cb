"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count
from xxhash import xxh64_intdigest

from tickmood.llm.bloom import without
from tickmood.llm.components import union_find
from tickmood.llm.pivots import CELL_SIZE, find_similar_fingerprints
from tickmood.llm.steps import stored
from tickmood.llm.texts import select_document_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASHES_PER_VOTE = 65_535


def simhash_clusters(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Every pair of fingerprints within Hamming distance ``max_distance`` (0 to 4) is connected.
    ``component_id`` is the minimum id in the document's connected component, and is null only if
    all of those ids are null. Texts without words have fingerprint zero and are clustered as usual.
    ``cell_size`` is passed to :func:`find_similar_fingerprints` and only affects load balancing.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            values = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    texts = select_document_texts(documents)
    fingerprints = stored(
        texts.mapInArrow(compute_fingerprints, "doc_id long, fingerprint long")
    )
    edges = find_similar_fingerprints(fingerprints, max_distance, cell_size)
    joined = fingerprints.join(
        union_find(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_root = stored(joined.withColumn("root", coalesce("root", "fingerprint")))
    clusters = with_root.groupBy("root").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    with_cluster = with_root.join(stored(clusters.where("size > 1")), "root", "left")
    component_id = coalesce("least", "doc_id").alias("component_id")
    return with_cluster.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near duplicates, keeping the minimum id of each cluster and any rows with a null id.

    All columns are preserved. Rows that share an id are kept or dropped together.
    """
    clusters = simhash_clusters(documents, shingle_words, max_distance)
    return without(documents, clusters.where("doc_id <> component_id"), "doc_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_VOTE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])
