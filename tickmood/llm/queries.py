"""Queries that run each operator on a full corpus table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tickmood.llm.bpe import encode_texts, id_count
from tickmood.llm.exact_dedup import find_exact_duplicates
from tickmood.llm.licenses import find_notices
from tickmood.llm.line_dedup import drop_duplicate_lines
from tickmood.llm.neighbours import build_index, search_index
from tickmood.llm.packing import pack_documents
from tickmood.llm.simhash import simhash_clusters
from tickmood.llm.tables import is_held_out, read_corpus_table, training_labels
from tickmood.llm.token_counts import count_tokens
from tickmood.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from tickmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    infer_normalization_aliases,
    extract_html_aliases,
    classify_urls,
)
from tickmood.llm.vocabulary import tokenizer_file
from tickmood.operators.unions import union_by_name
from tickmood.scratch import scratch_folder
from tickmood.sources.tables import literal_table, ensure_min_partitions

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Licence phrases whose exact match positions are reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
NEIGHBOURS = 20
QUERY_ID_STEP = 20


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own URL rule, falling back to the rules for its aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    aliases = union_by_name(
        extract_html_aliases(pages), infer_normalization_aliases(pages)
    )
    return classify_urls(pages, literal_table(spark, URL_RULES, RULE_SCHEMA), aliases)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of both results."""
    tokenizer = tokenizer or tokenizer_file()
    return encode_texts(
        _read_documents(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    deduplicated = drop_duplicate_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "removed_lines")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    packed = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer or tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        content=lambda ids: crc32(ids).alias("ids_crc32"),
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash_clusters(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences each document mentions; ``score`` is the similarity of its best match."""
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return find_notices(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.word).alias("first_word"),
        array_max(base_matches.word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        "matches",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    corpus = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(corpus, training_labels(spark, data_dir))
    return score_toxicity(ensure_min_partitions(corpus), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and query with those whose id is a multiple of ``QUERY_ID_STEP``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return search_index(build_index(vectors), queries, NEIGHBOURS)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Pass ``cache_dir`` to reuse the counts across runs."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer or tokenizer_file(),
        cache_dir or scratch_folder(spark, "token-counts"),
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


CATALOG = {
    job.__name__: job
    for job in (
        url_verdicts,
        bpe_round_trip,
        fuzzy_line_dedup,
        best_fit_packing,
        simhash_near_dedup,
        license_scan,
        toxicity_scores,
        nearest_neighbours,
        exact_dedup,
        token_counts,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
