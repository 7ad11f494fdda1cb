"""Skip-pointer traversal: each node sets how far to skip ahead, as in a cooldown after an alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickmood.operators.series import with_running_totals
from tickmood.operators.totals import min_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET
from tickmood.scratch import materialize


def traverse_skip_pointers(nodes: DataFrame) -> DataFrame:
    """Traverse each asset's nodes and return the ``place`` and ``hop`` number of those visited.

    Each node has an integer ``place``, unique per asset, and a larger ``skip_to``. Traversal
    starts at the minimum ``place`` with hop 0 and advances to the first ``place`` at or after
    ``skip_to``, until there is none or ``skip_to`` is null. ``nodes`` is read several times, so
    materialize it first.

    Uses pointer doubling: each iteration doubles the known path length and every pointer's stride.
    """
    pointers = materialize(_find_successors(nodes))
    visited = materialize(
        nodes.groupBy(ASSET).agg(lit(0).alias("hop"), F.min("place").alias("place"))
    )
    stride = 1
    while True:
        newly_visited = materialize(
            visited.join(pointers, [ASSET, "place"]).select(
                ASSET, (col("hop") + stride).alias("hop"), col("next").alias("place")
            )
        )
        if newly_visited.isEmpty():
            return visited
        visited = union_by_name(visited, newly_visited)
        # Only visited nodes and pointer targets can be on the path, so prune the rest.
        candidates = union_by_name(
            visited, pointers.select(ASSET, col("next").alias("place")).distinct()
        )
        first_hop = pointers.join(candidates, [ASSET, "place"], "left_semi").toDF(
            ASSET, "place", "via"
        )
        second_hop = pointers.withColumnRenamed("place", "via")
        pointers = materialize(first_hop.join(second_hop, [ASSET, "via"]).drop("via"))
        stride *= 2


def _find_successors(nodes: DataFrame) -> DataFrame:
    """Return each node's successor as ``next``, omitting nodes that have none."""
    targets = nodes.select(
        ASSET, col("place").alias("at"), col("place").alias("offered")
    )
    probes = nodes.select(ASSET, col("skip_to").alias("at"), "place").dropna(
        subset="at"
    )
    aggregates = {"next": min_of("offered").from_the_end()}
    matched = with_running_totals(
        union_by_name(targets, probes), aggregates, order=("at", "offered", "place")
    )
    return matched.select(ASSET, "place", "next").dropna()
