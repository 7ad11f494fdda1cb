"""Token counting with a persistent cache, so each text is encoded only once per tokenizer."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickmood.functions.columns import evaluate_once
from tickmood.llm.bloom import BloomFilter
from tickmood.llm.steps import stored
from tickmood.llm.texts import configure_python_workers, sanitize_text
from tickmood.llm.vocabulary import is_plain_byte_bpe, cache_per_worker, shared_encoder
from tickmood.operators.unions import union_by_name
from tickmood.sources.files import FileSystemClient
from tickmood.sources.tables import literal_table

CACHE_SCHEMA = "tokenizer_digest string, digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each document.

    ``tokenizer_path`` is a ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) file. No
    special tokens, truncation or padding are applied. Both counts refer to the normalised text,
    and are zero for null and empty texts.

    Counts in ``cache_dir`` are keyed by that text's SHA-256 and :func:`tokenizer_digest`. Each
    distinct cache miss is encoded once and written to a per-run subdirectory, so failed or
    concurrent runs may leave harmless duplicate entries, but never incorrect ones.
    """
    spark = documents.sparkSession
    tokenizer_hash = tokenizer_digest(tokenizer_path)
    cache_path = f"{cache_dir.rstrip('/')}/{tokenizer_hash}"
    texts = evaluate_once(
        documents.select("doc_id", normalise(sanitize_text()).alias("text")),
        digest=unhex(sha2("text", 256)),
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = stored(texts.select("doc_id", "digest", n_bytes))
    cache_keys = (
        doc_digests.groupBy("digest")
        .count()
        .withColumn("tokenizer_digest", lit(tokenizer_hash))
    )
    lookup_results = stored(
        cache_keys.join(
            _read_cached_counts(spark, cache_path),
            ["digest", "tokenizer_digest"],
            "left",
        ).select(
            "digest",
            "count",
            "n_tokens",
            col("n_tokens").isNotNull().alias("was_cached"),
        )
    )
    run_path = f"{cache_path}/{uuid.uuid4().hex}"
    computed_counts = _compute_token_counts(
        _distinct_cache_misses(texts.select("digest", "text"), lookup_results),
        tokenizer_path,
    )
    computed_counts.withColumn("tokenizer_digest", lit(tokenizer_hash)).write.parquet(
        run_path
    )
    new_counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(run_path)
        .withColumn("was_cached", lit(False))
    )
    counts = union_by_name(lookup_results.where("was_cached"), new_counts)
    return doc_digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def tokenizer_digest(tokenizer_path: str) -> str:
    """Return a SHA-256 digest of the tokenizer file and its library's name and version."""
    library = "sentencepiece" if tokenizer_path.endswith(".model") else "tokenizers"
    version_header = f"{library} {version(library)}\n".encode()
    return hashlib.sha256(
        version_header + Path(tokenizer_path).read_bytes()
    ).hexdigest()


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not FileSystemClient(spark, cache_path).exists(cache_path):
        return literal_table(spark, [], CACHE_SCHEMA)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(
        cache_path, recursiveFileLookup=True
    )
    return entries.dropDuplicates(["digest", "tokenizer_digest"])


def _distinct_cache_misses(texts: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Return one text per uncached digest. Bloom filters avoid shuffling most unique texts."""
    misses = lookup_results.where("NOT was_cached")
    candidates = BloomFilter.of_keys(misses, "digest").possible(texts, "digest")
    cached_or_duplicate = BloomFilter.of_keys(
        lookup_results.where("was_cached OR count > 1"), "digest"
    )
    deduplicated = cached_or_duplicate.possible(candidates, "digest").dropDuplicates(
        ["digest"]
    )
    return union_by_name(
        cached_or_duplicate.impossible(candidates, "digest"),
        deduplicated.join(misses, "digest", "semi"),
    )


def _compute_token_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    token_counter = _make_token_counter(texts.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(token_counter(batch["text"])).cast(pa.int64())
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return configure_python_workers(texts).mapInArrow(
        count_batch_tokens, "digest binary, n_tokens long"
    )


def _make_token_counter(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], Sequence[int]]:
    if is_plain_byte_bpe(tokenizer_path):
        get_encoder = shared_encoder(spark, tokenizer_path)
        return lambda texts: get_encoder().count(texts)
    loader = (
        _load_sentencepiece if tokenizer_path.endswith(".model") else _load_tokenizers
    )
    get_encode_fn = cache_per_worker(spark, loader, Path(tokenizer_path).read_bytes())
    return lambda texts: [len(get_encode_fn()(text.as_py())) for text in texts]


def _load_sentencepiece(definition: bytes) -> Callable[[str], Sequence]:
    return SentencePieceProcessor(model_proto=definition).encode


def _load_tokenizers(definition: bytes) -> Callable[[str], Sequence]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)
