"""Read historical CSV data for either feed, from files or from a table of raw lines.

Each line is one record. Fields may be quoted, with embedded quotes doubled; empty fields are null
and whitespace is not trimmed. Records contain ``file_name``, ``line_no``, ``line_text``, the feed's
typed fields and a rejection ``reason``, which is null for valid records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    length,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    when,
)

from tickmood.functions.columns import evaluate_once
from tickmood.functions.parsing import read_local_time, read_number
from tickmood.operators.joins import broadcast_if_small
from tickmood.schemas import CSV_LINE_TABLES, FEED_FIELDS, LANDING_TABLES, SEQ
from tickmood.scratch import materialize
from tickmood.sources.tables import has_table, ensure_min_partitions, read_table

_MALFORMED = "_malformed"
_MAX_FIELDS = 20_000
_DIALECT = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": _MALFORMED}
_FIELD_PARSERS = {
    "timestamp_ntz": (read_local_time, "bad_timestamp"),
    "double": (read_number, "bad_number"),
}


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse numbered lines into records, skipping each file's header line and any empty lines."""
    fields = FEED_FIELDS[feed]
    raw_fields = col("_texts")
    string_schema = ", ".join(f"{name} string" for name in (*fields, _MALFORMED))
    parsed = evaluate_once(
        lines.where((col("line_no") != 1) & (col("line_text") != "")),
        _texts=from_csv(_sanitize_line(col("line_text")), string_schema, _DIALECT),
    )
    columns = {name: raw_fields[name] for name in fields}
    reason = when(raw_fields[_MALFORMED].isNotNull(), "wrong_field_count")
    for name, data_type in fields.items():
        if data_type in _FIELD_PARSERS:
            parser, error_code = _FIELD_PARSERS[data_type]
            columns[name] = parser(raw_fields[name])
            reason = reason.when(
                raw_fields[name].isNotNull() & col(name).isNull(), error_code
            )
    return evaluate_once(parsed, **columns).withColumn("reason", reason).drop("_texts")


def _sanitize_line(line: Column) -> Column:
    """Replace a line wide enough to crash the parser with one that fails the field count check."""
    separators = regexp_replace(line, '"[^"]*"|[^,]', "")
    is_too_wide = (octet_length(line) >= _MAX_FIELDS) & (
        length(separators) >= _MAX_FIELDS
    )
    return when(is_too_wide, ",").otherwise(line)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines, each with a unique ``seq``.

    Large files are read in parallel splits, and line numbers are derived from per-split counts to
    avoid shuffling the lines. The lines are materialized first because split boundaries may differ
    between reads.
    """
    lines = materialize(
        spark.read.text(path).select(
            monotonically_increasing_id().alias(SEQ),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits = materialize(
        lines.groupBy("file_name", "split_start")
        .agg(count("*").alias("lines"), F.max(SEQ).alias("last_seq"))
        .select(
            "file_name", "split_start", (last_line_no - col("last_seq")).alias("shift")
        )
    )
    return (
        lines.join(
            broadcast_if_small(splits, splits.count()), ["file_name", "split_start"]
        )
        .withColumn("line_no", col(SEQ) + col("shift"))
        .select(SEQ, "file_name", "line_no", "line_text")
    )


def read_csv_history(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's CSV records, each with a unique ``seq``.

    Use the raw line table in ``data_dir`` if it exists. Otherwise, fall back to the file or
    directory named ``<landing table>.csv``.
    """
    if has_table(spark, data_dir, CSV_LINE_TABLES[feed]):
        lines = read_table(spark, data_dir, CSV_LINE_TABLES[feed])
        numbered = lines.withColumn(SEQ, monotonically_increasing_id())
        return parse_lines(ensure_min_partitions(numbered), feed)
    return parse_lines(
        read_file_lines(spark, f"{data_dir}/{LANDING_TABLES[feed]}.csv"), feed
    )


def clear_accepted_line_text(records: DataFrame) -> DataFrame:
    """Null out ``line_text`` on accepted records. Rejected records keep it so they can be fixed."""
    return records.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason."""
    return records.where(col("reason").isNotNull()).select(
        "file_name", "line_no", "line_text", "reason"
    )
