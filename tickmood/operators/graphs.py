"""Connected components and PageRank over edges from ``source`` to ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tickmood.operators.unions import union_by_name
from tickmood.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the minimum node of its ``component``.

    The minimum node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a few iterations even on long chains.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("component"),
    ).where("node <> component")
    while True:
        links = materialize(_small_star(_large_star(links)))
        if _is_star_forest(links):
            return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "component")
    joined = links.join(min_neighbours, "component", "left")
    return joined.select(
        "node", coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = _min_neighbours(links)
    siblings = (
        links.join(min_neighbours, "node")
        .where("component <> least")
        .select("component", "least")
    )
    return (
        union_by_name(siblings.toDF("node", "least"), min_neighbours)
        .toDF("node", "component")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has degree 1."""
    endpoints = links.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.where("points = 1 AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with transitions proportional to ``weight``.

    Teleportation is uniform, including from dangling nodes. Each power iteration is one join and
    one aggregation; iteration stops once the L1 change in scores is within ``tolerance``.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (col("weight") / col("outgoing") * damping).alias("share")
    transitions = materialize(
        edges.join(out_weights, "source").select("source", "target", transition_prob)
    )
    teleport_prob = (
        when(col("outgoing").isNull(), 1.0).otherwise(1 - damping).alias("jumping")
    )
    nodes = nodes.join(out_weights.withColumnRenamed("source", "node"), "node", "left")
    nodes, (num_nodes, teleport_mass) = materialize_with_metrics(
        nodes.select("node", teleport_prob), count("*"), avg("jumping")
    )
    scores = nodes.withColumn("score", lit(1 / (num_nodes or 1)))
    residual = 1.0 if num_nodes else 0.0
    while residual > tolerance:
        contributions = transitions.join(
            scores.withColumnRenamed("node", "source"), "source"
        ).select(
            col("target").alias("node"), (col("score") * col("share")).alias("flow")
        )
        next_scores = (
            union_by_name(
                contributions, scores.withColumn("flow", lit(teleport_mass / num_nodes))
            )
            .groupBy("node")
            .agg(F.sum("flow"), F.max("score"), F.max("jumping"))
            .toDF("node", "score", "before", "jumping")
        )
        score = col("score")
        scores, (residual, teleport_mass) = materialize_with_metrics(
            next_scores,
            F.sum(F.abs(score - col("before"))),
            F.sum(score * col("jumping")),
        )
    return scores.select("node", "score")
