"""Corpus-wide removal of exact and near-duplicate lines.

Each line is identified by its *tag*, a hash of its text, so identical lines are compared as one.

1. Assign lines whose MinHash signatures match in a band to the same LSH *bucket*.
2. Record the position of every line, along with its text if it belongs to a bucket.
3. Split buckets into bounded-size *tiles*. Each task compares a tile's *probe* lines with its other
   lines by exact Jaccard similarity, and union-find merges the resulting edges into clusters.
4. Keep the first occurrence in each cluster and rewrite the documents that contain the others.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ltrim,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName, column, evaluate_once
from tickmood.llm.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    run_offsets,
    rebatch_by_key,
)
from tickmood.llm.bloom import BloomFilter
from tickmood.llm.components import build_star_edges, union_find
from tickmood.llm.line_buckets import find_candidate_buckets
from tickmood.llm.minhash import LineSimilarity
from tickmood.llm.steps import stored
from tickmood.llm.texts import sanitize_text
from tickmood.operators.unions import union_by_name

BLOCK_LINES = 192

# Lines longer than this count as multiple lines when sizing blocks.
_BYTES_PER_LINE = 2048
_HASH_BATCH_BYTES = 1 << 17


def drop_duplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Deduplicate lines in ``text`` and add a ``removed_lines`` count, preserving other columns.

    Lines are delimited by ``\\n``. Identical and similar lines are clustered transitively, and only
    each cluster's first occurrence is kept, ordered by ``doc_id`` and then line number. Blank lines
    are always kept, and lines shorter than a shingle are removed only if they are exact duplicates.

    Bucket size is not capped; ``block_lines`` only controls tile size. Tags are 64-bit hashes, so
    among 10^11 lines about one in 10^8 collides with another. The input is scanned four times, so
    pass a materialized table.

    Null text stays null, and text with all lines removed becomes empty. Rows with a null id sort
    last. Rows with the same id and text are treated as one document and get the same result. An
    existing ``removed_lines`` column is overwritten.
    """
    keyed = evaluate_once(
        documents.select(
            "doc_id", struct("*").dropFields("removed_lines").alias("row")
        ),
        doc_key=xxhash64("doc_id", "row.text"),
    )
    buckets = find_candidate_buckets(documents, similarity)
    occurrences = stored(
        _find_line_occurrences(keyed, BloomFilter.of_keys(buckets, "tag"))
    )
    lines = stored(
        occurrences.groupBy("tag")
        .agg(F.min(_line_position()), F.count("*"), F.max("line"))
        .toDF("tag", "first", "uses", "line")
        .where("uses > 1 OR line IS NOT NULL")
    )
    texts = lines.where("line IS NOT NULL").select("tag", "line")
    forest = _cluster_similar_lines(buckets, texts, similarity, block_lines)
    return _apply_removals(
        keyed, stored(_find_removals(occurrences, lines.select("tag", "first"), forest))
    )


def _find_line_occurrences(
    keyed: DataFrame, candidate_filter: BloomFilter
) -> DataFrame:
    """Return each non-blank line's position and ``tag``, plus the ``line`` text for candidates."""
    exploded = posexplode(split(sanitize_text("row.text"), "\n")).alias(
        "line_no", "line"
    )
    lines = keyed.select("doc_id", "doc_key", exploded).where(
        ltrim("line", lit(" \t\r")) != ""
    )
    flagged = candidate_filter.marked(
        lines.withColumn("tag", xxhash64("line")), "tag", "suspect"
    )
    return flagged.withColumn("line", when(col("suspect"), col("line"))).drop("suspect")


def _line_position() -> Column:
    """Return a line's position as a struct that sorts in corpus order."""
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "doc_key", "line_no")


def _cluster_similar_lines(
    buckets: DataFrame, texts: DataFrame, similarity: LineSimilarity, block_lines: int
) -> DataFrame:
    """Cluster similar lines that share a bucket and return the union-find forest of their tags.

    Each member is first compared with the line with the smallest tag in its bucket, which resolves
    large groups of near-duplicates in linear time. Only members left outside the bucket's largest
    cluster are then compared with all other members.
    """
    weight = ceil(octet_length("line") / _BYTES_PER_LINE) / block_lines
    members = stored(buckets.join(texts.select("tag", weight.alias("share")), "tag"))
    forest = union_find(_verified(_build_star_tiles(members), texts, similarity))
    tiles = _build_residual_tiles(_with_root(members, forest))
    return union_find(union_by_name(forest, _verified(tiles, texts, similarity)))


def _with_root(lines: DataFrame, forest: DataFrame) -> DataFrame:
    joined = lines.join(forest.toDF("tag", "root"), "tag", "left")
    return joined.withColumn("root", coalesce("root", "tag"))


def _block(num_blocks: ColumnOrName) -> Column:
    return pmod("tag", column(num_blocks))


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a bucket's smallest tag, the ``probe``, with each block of the rest."""
    centers = members.groupBy("bucket").agg(
        F.min("tag").alias("centre"), ceil(F.sum("share")).alias("blocks")
    )
    pairs = members.join(stored(centers), "bucket").where("tag <> centre")
    return pairs.select(
        xxhash64("centre", _block("blocks")).alias("tile"),
        stack(lit(2), "centre", lit(True), "tag", lit(False)).alias("tag", "probe"),
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build two-block tiles that pair lines outside a bucket's largest cluster with all others."""
    clusters = members.groupBy("bucket", "root").agg(
        F.sum("share").alias("share"), F.count("*").alias("lines")
    )
    unresolved_buckets = stored(
        clusters.groupBy("bucket")
        .agg(
            max_by("root", "share").alias("largest"),
            ceil(F.sum("share") - F.max("share")).alias("probe_blocks"),
            ceil(F.max("share")).alias("other_blocks"),
            ((F.count("*") > 1) & (F.sum("lines") > 2)).alias("is_open"),
        )
        .where("is_open")
    )
    is_probe = col("root") != col("largest")
    probe_blocks = col("probe_blocks")
    block = when(is_probe, _block(probe_blocks)).otherwise(
        probe_blocks + _block("other_blocks")
    )
    last_paired_block = (
        probe_blocks - 1 + when(is_probe, col("other_blocks")).otherwise(0)
    )
    paired_blocks = array_remove(sequence(lit(0), last_paired_block), block)
    pairs = members.join(unresolved_buckets, "bucket").withColumn(
        "partner", explode(paired_blocks)
    )
    tile = xxhash64("bucket", least(block, "partner"), greatest(block, "partner"))
    return pairs.select(tile.alias("tile"), "tag", is_probe.alias("probe"))


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges connecting each tile's probes to its lines that pass the exact Jaccard check."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            slices = slice_by_bytes(batch["line"], _HASH_BATCH_BYTES)
            shingles, sizes = map(
                np.concatenate, zip(*map(similarity.shingle_sets, slices))
            )
            offsets, tile_offsets = lengths_to_offsets(sizes), run_offsets(
                batch["tile"].to_numpy()
            )
            probe_counts = np.add.reduceat(
                np.asarray(batch["probe"], int), tile_offsets[:-1]
            )
            roots = [
                start + similarity.classes(shingles, offsets[start : stop + 1], count)
                for (start, stop), count in zip(
                    pairwise(tile_offsets.tolist()), probe_counts.tolist()
                )
            ]
            yield build_star_edges(batch["tag"], np.concatenate(roots))

    tile_lines = tiles.distinct().join(texts, "tag").repartition("tile")
    ordered = tile_lines.sortWithinPartitions("tile", desc("probe"), "tag")
    return stored(ordered.mapInArrow(verify_tiles, "node long, root long"))


def _find_removals(
    occurrences: DataFrame, lines: DataFrame, forest: DataFrame
) -> DataFrame:
    """Return the ``removed`` line numbers for each affected document."""
    clustered = _with_root(lines, forest)
    first_by_cluster = stored(
        clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    keep_positions = clustered.join(first_by_cluster, "root").select("tag", "keeper")
    candidates = BloomFilter.of_keys(lines, "tag").possible(
        occurrences.drop("line"), "tag"
    )
    duplicates = candidates.join(keep_positions, "tag").where(
        _line_position() != col("keeper")
    )
    return duplicates.groupBy("doc_id", "doc_key").agg(
        collect_set("line_no").alias("removed")
    )


def _apply_removals(keyed: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the given lines. A Bloom filter lets nearly all unchanged documents skip the shuffle."""
    removal_filter = BloomFilter.of_keys(removals, "doc_key")
    renamed_removals = removals.toDF("removal_id", "removal_key", "removed")
    join_condition = expr("doc_key = removal_key AND doc_id <=> removal_id")
    candidates = evaluate_once(
        removal_filter.possible(keyed, "doc_key").join(
            renamed_removals, join_condition, "left"
        ),
        lines=split("row.text", "\n"),
    )
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    text = array_join(
        transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    updated = candidates.select(
        col("row").withField("text", coalesce(text, "row.text")).alias("row"),
        array_size("removed").alias("removed_lines"),
    )
    combined = union_by_name(
        removal_filter.impossible(keyed, "doc_key").select("row"), updated
    )
    return combined.select(
        "row.*", coalesce("removed_lines", lit(0)).alias("removed_lines")
    )
