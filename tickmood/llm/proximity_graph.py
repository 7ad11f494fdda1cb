"""Batched construction and search of a robust-pruned graph over one shard of vectors.

The graph follows Subramanya et al., "DiskANN" (2019). Points are inserted in batches of increasing
size, as in Manohar et al., "ParlayANN" (2024). Rows of ``edges`` are padded with -1.
"""

import numpy as np

from tickmood.llm.arrays import run_offsets

_ENTRY_POINTS = 32
_POINTS_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 4
# Sentinel beam entry that sorts last, counts as expanded and decodes to point id -1.
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, width: int, slack: float
) -> np.ndarray:
    """Build each point's outgoing edges by Euclidean distance. The first points are entry points.

    A greedy search of the current graph finds candidate neighbours for each new point. Pruning
    keeps up to ``degree`` of them and reverse edges are added; a point that exceeds twice that many
    is pruned again. A final edge links each point to the next, so every point is reachable.
    """
    edges = np.full((len(points), 2 * degree), -1, np.int32)
    # Augment both sides with one coordinate so that maximum inner product means minimum distance.
    augmented_points = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
    augmented_queries = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + _POINTS_PER_BATCH, len(points)),
        )
        candidates = beam_search(
            augmented_points[:num_inserted], edges, augmented_queries[new_ids], width
        )
        edges[new_ids, :degree] = robust_prune(
            points, new_ids, candidates, degree, slack
        )
        _add_reverse_edges(points, edges, new_ids, degree, slack)
        num_inserted += len(new_ids)
    next_ids = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    is_linked = (edges == next_ids).any(axis=1, keepdims=True)
    return np.hstack([edges, np.where(is_linked, np.int32(-1), next_ids)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's top ``width`` points by inner product, as found by best-first search.

    Each step expands the best few unexpanded points in the beam.
    """
    batches = np.split(
        queries, range(_POINTS_PER_BATCH, len(queries), _POINTS_PER_BATCH)
    )
    return np.vstack([_search_batch(points, edges, batch, width) for batch in batches])


def _search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    # Each query has its own slice of visited flags; the -1 padding maps to the first flag.
    stride = len(points) + 1
    visited = np.zeros(len(queries) * stride, bool)
    visited[::stride] = True
    query_ids = np.arange(len(queries))
    frontier = np.arange(min(_ENTRY_POINTS, len(points)))
    while len(query_ids):
        flat_indices = (query_ids[:, None] * stride + 1 + frontier).ravel()
        flat_indices = np.sort(flat_indices.compress(~visited.take(flat_indices)))
        visited[flat_indices] = True
        query_ids, point_ids = np.divmod(
            flat_indices[run_offsets(flat_indices)[:-1]] - 1, stride
        )
        scores = np.einsum(
            "ij,ij->i", points.take(point_ids, 0), queries.take(query_ids, 0)
        )
        beams = _merged(beams, query_ids, _encode_beam_entries(scores, point_ids))
        unexpanded = beams & 1 == 0
        to_expand = unexpanded & (unexpanded.cumsum(axis=1) <= _EXPANSIONS_PER_STEP)
        query_ids = np.flatnonzero(to_expand) // width
        frontier = edges[_decode_point_ids(beams[to_expand])]
        beams |= to_expand
    return _decode_point_ids(beams)


def _encode_beam_entries(scores: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    """Pack entries into integers that sort by descending score. Bit 0 is the expanded flag."""
    bits = np.negative(scores, dtype=np.float32).view(np.int32)
    # The bit patterns of negative floats sort in reverse order.
    sort_keys = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)
    return sort_keys.astype(np.int64) << 32 | point_ids << 1


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _merged(
    beams: np.ndarray, query_ids: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Merge new entries into each query's sorted beam, keeping the best up to the beam width."""
    accepted = np.flatnonzero(entries < beams[query_ids, -1])
    columns = _positions_within_runs(query_ids[accepted])
    candidates = np.full((len(beams), columns.max(initial=0) + 1), _EMPTY_SLOT)
    candidates[query_ids[accepted], columns] = entries[accepted]
    return np.sort(np.hstack([beams, candidates]))[:, : beams.shape[1]]


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(keys)
    return np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    slack: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours per source from its row of distinct candidates.

    Candidates are visited nearest first, and dropped if a retained one is ``slack`` times closer to
    them than the source is. Those retained even without slack take priority, so that a dense
    cluster cannot use up all edges.
    """
    padding = max(0, degree - candidates.shape[1])
    candidates = np.pad(candidates, ((0, 0), (0, padding)), constant_values=-1)
    sq_dists = np.square(points[candidates] - points[sources, None]).sum(axis=2)
    order = np.argsort(
        np.where(candidates < 0, np.inf, sq_dists), axis=1, kind="stable"
    )
    candidates, sq_dists = (
        np.take_along_axis(values, order, 1) for values in (candidates, sq_dists)
    )
    deltas = points[candidates] - points[sources, None]
    pairwise_sq_dists = (
        sq_dists[:, None]
        + sq_dists[:, :, None]
        - 2 * deltas @ deltas.transpose(0, 2, 1)
    )

    def compute_keep_mask(factor: float) -> np.ndarray:
        keep_mask = candidates >= 0
        for slot in range(candidates.shape[1] - 1):
            rest = slice(slot + 1, None)
            is_occluded = (
                factor**2 * pairwise_sq_dists[:, slot, rest] < sq_dists[:, rest]
            )
            keep_mask[:, rest] &= ~(is_occluded & keep_mask[:, slot, None])
        return keep_mask

    priority = np.where(
        compute_keep_mask(1.0), 0, np.where(compute_keep_mask(slack), 1, 2)
    )
    selected = np.argsort(priority, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(np.where(priority < 2, candidates, -1), selected, 1)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    slack: float,
) -> None:
    """Add reverse edges for the new points, pruning any adjacency list that would overflow."""
    rows, slots = np.nonzero(edges[new_ids] >= 0)
    order = np.argsort(edges[new_ids[rows], slots], kind="stable")
    targets = new_ids[rows[order]]
    sources = edges[new_ids[rows], slots][order]
    while len(sources):
        slots = (edges[sources] >= 0).sum(axis=1) + _positions_within_runs(sources)
        fits = slots < edges.shape[1]
        edges[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        overflow_ids = np.unique(sources)
        for batch in np.split(
            overflow_ids, range(_POINTS_PER_BATCH, len(overflow_ids), _POINTS_PER_BATCH)
        ):
            edges[batch, :degree] = robust_prune(
                points, batch, edges[batch], degree, slack
            )
            edges[batch, degree:] = -1
