"""Two-pass exact deduplication using a Bloom filter. No Python runs on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from tickmood.llm.bloom import MAX_WORDS, BloomFilter, without
from tickmood.llm.steps import stored
from tickmood.llm.texts import ascii_lower
from tickmood.operators.unions import union_by_name


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``digest`` per document.

    Documents are duplicates if their normalized texts have the same SHA-256, and the largest id in
    each group is kept. The first pass builds a Bloom filter of potentially duplicated digests. The
    second groups only the rows that match it, after partial aggregation; all other rows are unique.

    Null and empty texts form one group. Identical rows all count toward ``group_size`` and get the
    same ``kept`` value. A row with a null id is kept only if every id in its group is null.
    """
    digest = unhex(sha2(normalize(coalesce("text", lit(""))), 256))
    digests = stored(documents.select("doc_id", digest.alias("digest")))
    duplicate_filter = BloomFilter.of_repeats(digests, "digest", max_filter_words)
    candidates = duplicate_filter.possible(digests, "digest")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = duplicate_filter.impossible(digests, "digest").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    # Materialize the groups: Spark only splits a skewed join if no aggregate feeds it directly.
    annotated = union_by_name(singletons, candidates.join(stored(groups), "digest"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return annotated.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    documents: DataFrame, normalize: Callable[[Column], Column] = ascii_lower
) -> DataFrame:
    """Drop the ids that :func:`find_exact_duplicates` does not keep, preserving all columns."""
    return without(
        documents,
        find_exact_duplicates(documents, normalize).where("NOT kept"),
        "doc_id",
    )
