"""Approximate nearest neighbour search by inner product, using a robust-pruned graph per shard."""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tickmood.llm.arrays import unflatten_lists, flatten_lists, matrix_to_lists
from tickmood.llm.proximity_graph import beam_search, build_graph
from tickmood.llm.steps import stored
from tickmood.settings import shuffle_partitions

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
BEAM_WIDTH = 128

INDEX_SCHEMA = (
    "dimensions int, shard int, node long, vec_ids array<long>, "
    "embedding array<double>, edges array<int>"
)

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = 24,
    build_width: int = 64,
    slack: float = 1.2,
) -> DataFrame:
    """Build a graph index (:data:`INDEX_SCHEMA`) from rows of ``vec_id`` and ``embedding``.

    The result is a regular table that can be saved and searched later. Rows are hash-partitioned
    into shards of about ``shard_rows``, so clustered vectors cannot cause skew. Identical vectors
    in a shard share a node. See :func:`build_graph` for the other parameters.

    Rows are dropped if the id or vector is null, or the vector is empty, zero or contains a null,
    NaN or infinity. Rows are deduplicated, and each dimensionality is indexed separately.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _to_matrix(table), axis=0, return_inverse=True
        )
        order = _order_by_norm_desc(unique_vectors)
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[node_ids]
        edges = build_graph(
            _mobius_transform(unique_vectors), degree, build_width, slack
        )
        ids = table["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimensions": table["dimensions"][: len(unique_vectors)],
                "shard": table["shard"][: len(unique_vectors)],
                "node": np.arange(len(unique_vectors)),
                "vec_ids": unflatten_lists(ids, np.bincount(node_ids)),
                "embedding": matrix_to_lists(unique_vectors),
                "edges": unflatten_lists(edges[edges >= 0], (edges >= 0).sum(axis=1)),
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    sharded = valid_vectors.join(
        _compute_partition_counts(valid_vectors, shard_rows), "dimensions"
    ).distinct()
    # Assign shards to partitions round-robin; hashing would give some several and leave others empty.
    num_partitions = shuffle_partitions(vectors.sparkSession)
    sharded = sharded.withColumn("shard", _hash_partition_id()).repartitionById(
        num_partitions, "shard"
    )
    return stored(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    width: int | None = BEAM_WIDTH,
    exclude_self: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the input schema and rules of :func:`build_index`; queries with the same id are
    ranked together. Each query block searches each shard with a beam of ``width``, or by brute
    force if it is None. Candidates are rescored exactly, in double precision on the original
    vectors, and ties go to the smaller id. With ``exclude_self``, a query never matches the row
    with its own id.
    """

    def search_block(shard_nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        results = _search_shard(
            shard_nodes.sort_by("node"), query_block, k, width, exclude_self
        )
        return pa.Table.from_pylist(results, _RESULT_SCHEMA)

    valid_queries = _filter_valid_vectors(queries).distinct()
    block_counts = _compute_partition_counts(valid_queries, block_queries)
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    query_blocks = (
        valid_queries.join(block_counts, "dimensions")
        .withColumn("block", _hash_partition_id())
        .drop("parts")
    )
    query_blocks = query_blocks.join(stored(shard_counts), "dimensions").withColumn(
        "shard", _explode_range("shards")
    )
    nodes = (
        index.join(block_counts, "dimensions")
        .withColumn("block", _explode_range("parts"))
        .drop("parts")
    )
    group_keys = "dimensions", "shard", "block"
    cogrouped = nodes.groupBy(*group_keys).cogroup(query_blocks.groupBy(*group_keys))
    shard_results = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id array<long>, score array<double>"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shard_results.select("query_id", inline(arrays_zip("vec_id", "score")))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, width: int = BEAM_WIDTH
) -> float | None:
    """Return beam search recall@k against brute force, or None if there are no true neighbours."""
    approximate = search_index(index, queries, k, width).withColumn(
        "is_found", lit(True)
    )
    exact = search_index(index, queries, k, width=None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return exact.agg(try_divide(count("is_found"), count("*"))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.where(is_valid).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )


def _compute_partition_counts(vectors: DataFrame, rows_per_partition: int) -> DataFrame:
    num_partitions = ceil(count("*") / rows_per_partition).cast("int")
    return stored(vectors.groupBy("dimensions").agg(num_partitions.alias("parts")))


def _hash_partition_id() -> Column:
    return pmod(xxhash64("vec_id", "embedding"), "parts").cast("int")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values, _ = flatten_lists(table["embedding"].combine_chunks())
    return values.astype(np.float64).reshape(len(table), -1)


def _padded_edges(nodes: pa.Table) -> np.ndarray:
    targets, offsets = flatten_lists(nodes["edges"].combine_chunks())
    degrees = np.diff(offsets)
    edges = np.full((len(nodes), degrees.max()), -1, np.int32)
    edges[np.arange(degrees.max()) < degrees[:, None]] = targets
    return edges


def _scaled(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Invert vectors in the unit sphere so that a Euclidean graph supports inner product search.

    See Zhou et al., "Möbius Transformation for Fast Inner Product Search on Graph" (2019).
    """
    scaled = _scaled(vectors)
    return scaled / np.maximum(
        np.square(scaled).sum(axis=1, keepdims=True), np.float32(1e-20)
    )


def _order_by_norm_desc(vectors: np.ndarray) -> np.ndarray:
    """Return indices by descending norm (likeliest matches first), shuffling similar norms."""
    norms = np.linalg.norm(_scaled(vectors), axis=1)
    return np.argsort(-norms * np.random.default_rng(0).uniform(1, 1.2, len(vectors)))


def _search_shard(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    width: int | None,
    exclude_self: bool,
) -> list[dict]:
    if not len(nodes) or not len(query_block):
        return []
    vectors = _to_matrix(nodes)
    queries = _to_matrix(query_block)
    if width is None:
        beams = repeat(np.arange(len(nodes)))
    else:
        scaled_queries = _scaled(queries, axis=1)
        beams = beam_search(
            _scaled(vectors), _padded_edges(nodes), scaled_queries, max(width, k + 1)
        )
    all_ids, id_offsets = flatten_lists(nodes["vec_ids"].combine_chunks())
    # Ties go to the smaller id, so only a node's first k + 1 ids can reach the top k.
    eligible_counts = np.minimum(np.diff(id_offsets), k + 1)
    results = []
    for query_id, query, beam in zip(query_block["vec_id"].to_pylist(), queries, beams):
        beam = beam[beam >= 0]
        slots, id_positions = np.nonzero(np.arange(k + 1) < eligible_counts[beam, None])
        ids = all_ids[id_offsets[beam[slots]] + id_positions]
        # cumsum adds in a fixed order, so identical vectors get identical scores in every shard.
        scores = np.cumsum(vectors[beam] * query, axis=1)[slots, -1]
        order = np.lexsort((ids, -scores))
        top_k = (order[ids[order] != query_id] if exclude_self else order)[:k]
        results.append(
            {"query_id": query_id, "vec_id": ids[top_k], "score": scores[top_k]}
        )
    return results
