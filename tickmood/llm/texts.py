"""Helpers for cleaning document text and passing it to Python workers."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, translate

from tickmood.functions.columns import ColumnOrName

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "TOKENIZERS_PARALLELISM": "false",
}


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD for decoding in Python."""
    return make_valid_utf8(coalesce(text, lit("")))


def configure_python_workers(df: DataFrame) -> DataFrame:
    """Configure the session for low-memory Python workers and return ``df`` unchanged.

    Arrow batches are limited to 2 MB instead of 64 MB, since the JVM and each worker hold several
    copies. Workers use an allocator that releases memory to the OS, and no more threads than a
    task has cores. Existing user settings take precedence.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    return df


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, and apply :func:`configure_python_workers`."""
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return configure_python_workers(texts)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
