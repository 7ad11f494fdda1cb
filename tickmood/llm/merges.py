"""Vectorized byte-level BPE merges for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tickmood.llm.arrays import lengths_to_offsets, unflatten_bytes, flatten_bytes

# Tokenizer files store visible Latin-1 bytes as is and map the rest to code points from U+0100.
MASKED_BYTES = dict(
    enumerate((n for n in range(256) if n == 32 or not chr(n).isprintable()), 256)
)

_UNRANKED = 2**32 - 1
_DELETED = -1


class Merges:
    """The BPE merge table from a tokenizer file's ``model``: ranked id pairs and their merged ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        code_points = {byte: code for code, byte in MASKED_BYTES.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[chr(code_points.get(byte, byte))] for byte in range(256)]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids. Words must be pre-tokenized by the split pattern.

        Words with the same token count are processed together. Each merges its leftmost lowest-rank
        pair and moves to the next shorter group. A word is finished when it has no ranked pair.
        """
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for length in range(lengths.max(initial=0), 1, -1):
            word_idx = np.flatnonzero(lengths == length)
            positions = np.arange(length)[:, None]
            # Store one word per column so that NumPy's inner loop runs along the longer axis.
            block = ids.take(offsets[word_idx] + positions)
            ranks, merge_pos = self._best_pairs(block)
            active = np.flatnonzero(ranks < len(self._merged))
            word_idx = word_idx[active]
            block = block.take(active, axis=1)
            merge_pos = merge_pos[active]
            starts = offsets[word_idx]
            positions = positions[:-1]
            ids[starts + positions] = np.where(
                positions > merge_pos, block[1:], block[:-1]
            )
            ids[starts + merge_pos] = self._merged[ranks[active]]
            ids[starts + length - 1] = _DELETED
            lengths[word_idx] -= 1
        packed = ids[ids != _DELETED].astype("<u4")
        return unflatten_bytes(packed, packed.itemsize * lengths_to_offsets(lengths))

    def _best_pairs(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's lowest merge rank and its first position. Unranked pairs sort last."""
        pairs = block[:-1] << 32 | block[1:]
        ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape) & _UNRANKED
        best = (ranks * len(pairs) + np.arange(len(pairs))[:, None]).min(axis=0)
        return np.divmod(best, len(pairs))
