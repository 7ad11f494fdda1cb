"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickmood.llm.arrays import (
    SubstringHashes,
    flatten_code_points,
    run_offsets,
    mix_hashes,
)

_EMPTY_HASH = np.uint64(2**64 - 1)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines are similar if the Jaccard similarity of their sets of ``shingle_chars`` consecutive
    characters is at least ``threshold``. They are a candidate pair if all ``rows`` MinHash values
    match in any of their ``bands``. The defaults recall 99.8% of pairs at the threshold and all but
    one in a million at 0.9. Shorter shingles make unrelated lines in the same language collide, and
    those collisions grow quadratically with corpus size.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 16
    rows: int = 5

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one row of band keys per line. Each line must be at least one shingle long."""
        signatures = self._signatures(lines).reshape(len(lines), self.bands, self.rows)
        return mix_hashes(np.einsum("lbr,br->lb", signatures, self._multipliers))

    def shingle_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's sorted, distinct 64-bit shingle hashes, flattened, and their counts."""
        hashes, offsets = self._shingles(lines)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = hashes != _EMPTY_HASH
        is_first[1:] &= hashes[1:] != hashes[:-1]
        is_first[offsets[:-1]] = True
        return hashes[is_first], np.add.reduceat(is_first, offsets[:-1], dtype=np.int32)

    def classes(
        self, shingles: np.ndarray, offsets: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Cluster the shingle sets and return the smallest index in each set's cluster.

        ``offsets`` delimits the sets in ``shingles``. Only the first ``num_probes`` sets are
        compared with all others.
        """
        sizes = offsets[1:] - offsets[:-1]
        roots = np.arange(len(sizes))
        for probe in self._hopeful(shingles, offsets, min(num_probes, len(sizes) - 1)):
            rest = slice(probe + 1, None)
            if probe and (roots[rest] == roots[probe]).all():
                break
            overlap = _count_shared_shingles(
                shingles[offsets[probe] : offsets[probe + 1]], shingles, offsets[rest]
            )
            is_similar = (
                overlap / (sizes[probe] + sizes[rest] - overlap) >= self.threshold
            )
            merge_mask = np.zeros(len(sizes), bool)
            merge_mask[roots[probe]] = merge_mask[roots[rest][is_similar]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        return roots

    def _hopeful(
        self, shingles: np.ndarray, offsets: np.ndarray, num_probes: int
    ) -> Iterable[int]:
        """Return probe indices, skipping those with too little overlap with all other sets combined.

        This rules out, in a single pass, lines that only share a quoted passage.
        """
        if num_probes <= 2:
            return range(num_probes)
        sorted_hashes = np.sort(shingles[offsets[0] : offsets[-1]])
        duplicates = np.append(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], _EMPTY_HASH
        )
        offsets = offsets[: num_probes + 1]
        overlap = _count_shared_shingles(
            duplicates[run_offsets(duplicates)[:-1]], shingles, offsets
        )
        return np.flatnonzero(overlap / np.diff(offsets) >= self.threshold).tolist()

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash at each position of the concatenated lines, and the line offsets.

        Shingles that cross a line boundary are set to ``_EMPTY_HASH``.
        """
        code_points, offsets = flatten_code_points(lines)
        width = self.shingle_chars
        hashes = SubstringHashes(code_points).between(slice(-width), slice(width, None))
        hashes[offsets[1:-1, None] - np.arange(1, width)] = _EMPTY_HASH
        return hashes, offsets

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into a single bin.

        An empty bin copies the first non-empty bin in its own random permutation of bins, as in
        Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
        """
        hashes, offsets = self._shingles(lines)
        num_bins = self.bands * self.rows
        bin_ids = np.repeat(np.arange(len(lines)) * num_bins, np.diff(offsets))[
            : len(hashes)
        ]
        bin_ids += (
            (hashes >> _HALF_WORD_BITS) * np.uint64(num_bins) >> _HALF_WORD_BITS
        ).view(np.int64)
        min_hashes = np.full(len(lines) * num_bins, _EMPTY_HASH)
        np.minimum.at(min_hashes, bin_ids, hashes)
        densified = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_HASH)
        for shifts in self._steps_to_lenders:
            if not len(empty_bins):
                break
            densified[empty_bins] = fill_values = min_hashes[
                empty_bins + shifts[empty_bins % num_bins]
            ]
            empty_bins = empty_bins[fill_values == _EMPTY_HASH]
        return densified

    @cached_property
    def _steps_to_lenders(self) -> np.ndarray:
        bins = np.arange(self.bands * self.rows)
        return (
            np.random.default_rng(1).permuted(np.tile(bins, (len(bins), 1)), axis=1).T
            - bins
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        samples = np.random.default_rng(2).integers(
            2**64, size=(self.bands, self.rows), dtype="u8"
        )
        return samples | np.uint64(1)


def _count_shared_shingles(
    reference: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each set delimited by ``offsets``, count its shingles in the sorted ``reference`` array."""
    values = shingles[offsets[0] : offsets[-1]]
    is_match = reference.take(reference.searchsorted(values), mode="clip") == values
    return np.add.reduceat(is_match, offsets[:-1] - offsets[0], dtype=np.int32)
