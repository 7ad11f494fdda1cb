"""Connected components using distributed union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tickmood.llm.steps import stored

EDGES_PER_SHARD = 250_000


def union_find(links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``links`` is an edge list with two columns of the same integer, string or binary type. Self-loops
    and edges with a null endpoint are ignored. Each iteration runs union-find within bounded-size
    shards, then compresses cross-shard paths with a join. Edges are sharded by their larger
    endpoint, and each batch is reduced locally before the first shuffle, so the edges of a
    high-degree node are never concentrated in one task.
    """
    links = links.toDF("node", "root").where("node <> root")
    schema = links.schema.toNullable()

    def union_find_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _local_union_find(pa.table(batch)).to_batches()

    forest = stored(links.mapInArrow(union_find_batches, schema))
    num_shards = math.ceil(forest.count() / edges_per_shard)
    while num_shards:
        sharded = forest.withColumn("shard", pmod(xxhash64("node"), lit(num_shards)))
        forest = stored(
            sharded.groupBy("shard").applyInArrow(_local_union_find, schema)
        )
        if _is_flat(forest):
            break
        forest = _halve_paths(forest)
    return forest


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given index pairs and return the smallest index in each element's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: pa.Array, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``roots`` holds indices into ``nodes``."""
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _local_union_find(links: pa.Table) -> pa.Table:
    endpoints = links["node"], links["root"]
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    return pa.table(
        build_star_edges(nodes, union_pairs(np.arange(len(nodes)), left, right))
    )


def _halve_paths(forest: DataFrame) -> DataFrame:
    """Point each node to its smallest grandparent, if it has one."""
    grandparents = stored(
        forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
    )
    joined = forest.join(grandparents, "root", "left")
    return joined.select("node", coalesce("above", "root").alias("root"))


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = forest.select(
        posexplode(array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.where("is_child = 1 AND links > 1").count() == 0
