"""Link 64-bit fingerprints within a small Hamming distance using pivot-based filtering.

A fingerprint's *table* lists its Hamming distance to a set of reference fingerprints, the pivots.
By the triangle inequality, the difference between two tables in any coordinate is a lower bound on
the distance between the fingerprints. Only pairs that pass this filter are compared exactly.

The table also provides blocking keys. The 64 bits are split into ``max_distance + 2`` segments,
so two linked fingerprints match on at least two whole segments. Each pair of segments has a family
of pivots that are zero elsewhere. Fingerprints that match on those segments have the same distances
to that family after subtracting their distance to zero, and these distances identify their *cell*.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, lit, transform, when

from tickmood.llm.arrays import matrix_to_lists, rebatch_by_key
from tickmood.llm.bloom import BloomFilter
from tickmood.llm.components import build_star_edges, union_pairs
from tickmood.llm.steps import stored

CELL_SIZE = 2048

_PIVOTS_PER_FAMILY = 16


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges between ``fingerprint`` values that connect all pairs within ``max_distance``.

    The edges yield the same connected components as the full set of such pairs. Fingerprints are
    deduplicated first. A cell with more than ``cell_size`` of them is replaced by smaller cells
    that preserve every link, so the cost stays linear on large clusters of near-duplicates.
    """
    pivots = Pivots(max_distance)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pivots.cells(batch["fingerprint"].to_numpy())
            yield batch.append_column("cells", matrix_to_lists(cells))

    def link_within_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            roots = pivots.classes(
                batch["fingerprint"].to_numpy(), batch["cell"].to_numpy()
            )
            yield build_star_edges(batch["fingerprint"], roots)

    deduplicated = fingerprints.select("fingerprint").distinct()
    assignments = stored(
        deduplicated.mapInArrow(assign_cells, "fingerprint long, cells array<long>")
    )
    assignments = assignments.select("fingerprint", explode("cells").alias("cell"))
    shared_cells = stored(assignments.groupBy("cell").count().where("count > 1"))
    candidates = (
        BloomFilter.of_keys(shared_cells, "cell")
        .possible(assignments, "cell")
        .join(shared_cells, "cell")
    )
    split_cells = when(col("count") > cell_size, _midpoints(max_distance))
    reassigned = candidates.select(
        "fingerprint", explode(split_cells.otherwise(array("cell"))).alias("cell")
    )
    partitioned = reassigned.repartition("cell").distinct()
    partitioned = partitioned.sortWithinPartitions(
        "cell", bit_count("fingerprint"), "fingerprint"
    )
    return stored(partitioned.mapInArrow(link_within_cells, "node long, root long"))


class Pivots:
    """The zero pivot and pivot families for linking fingerprints within ``max_distance`` bits."""

    def __init__(self, max_distance: int):
        num_segments = max_distance + 2
        masks = [
            sum(1 << bit for bit in range(64) if bit % num_segments in segment_pair)
            for segment_pair in combinations(range(num_segments), 2)
        ]
        rng = np.random.default_rng(0)
        shape = (len(masks), _PIVOTS_PER_FAMILY)
        families = (
            rng.integers(2**64, size=shape, dtype="u8") & np.array(masks, "u8")[:, None]
        )
        self._max_distance = max_distance
        self._pivots = np.insert(families.ravel(), 0, 0)
        self._multipliers = rng.integers(2**63, size=shape)

    def tables(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distances to all pivots, one row per fingerprint."""
        return np.bitwise_count(fingerprints.view("u8")[:, None] ^ self._pivots).view(
            np.int8
        )

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's cell in every family. Linked fingerprints share at least one."""
        tables = self.tables(fingerprints)
        deltas = (tables[:, 1:] - tables[:, :1]).reshape(-1, *self._multipliers.shape)
        return (deltas * self._multipliers).sum(axis=2)

    def classes(self, fingerprints: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component within its cell.

        Rows must be sorted by cell and popcount (distance to zero). Each is compared with later
        rows at increasing gaps until the popcount difference rules out the rest.
        """
        tables = self.tables(fingerprints)
        fingerprints = fingerprints.view("u8")
        left = roots = np.arange(len(fingerprints))
        for gap in count(1):
            left = left[left + gap < len(fingerprints)]
            in_range = tables[left + gap, 0] - tables[left, 0] <= self._max_distance
            left = left[in_range & (cells[left + gap] == cells[left])]
            if not len(left):
                return roots
            unmerged = left[roots[left] != roots[left + gap]]
            lower_bounds = np.abs(tables[unmerged] - tables[unmerged + gap]).max(axis=1)
            candidates = unmerged[lower_bounds <= self._max_distance]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + gap]
            )
            matches = candidates[distances <= self._max_distance]
            roots = union_pairs(roots, matches, matches + gap)


def _midpoints(max_distance: int) -> Column:
    """Enumerate all values within ``ceil(max_distance / 2)`` bits of the fingerprint.

    Linked fingerprints share at least one such value, and few other pairs do.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    masks = lit(np.array(flip_masks, "u8").view(np.int64))
    return transform(masks, lambda mask: mask.bitwiseXOR(col("fingerprint")))
