"""Split texts into sentences and extract hashed word features from each sentence."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmood.llm.arrays import SubstringHashes, flatten_code_points, mix_hashes

FEATURE_BITS = 40

_STEM_LENGTHS = (4, 5)
_OTHER, _WORD, _FULL_STOP, _SPACE, _BREAK = range(5)


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and features for a batch of texts, where ``texts`` is the batch size.

    ``owners`` holds each sentence's text index, and ``starts`` and ``ends`` its span in that text.
    ``holders`` and ``features`` hold the sentence index and hash of each feature occurrence.
    """

    texts: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    holders: np.ndarray
    features: np.ndarray


def read_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and hash their features, skipping sentences without words.

    Words are lowercased alphanumeric runs. A sentence ends at a newline, a CJK sentence terminator,
    or ``.``, ``!`` or ``?`` followed by whitespace. Features are hashed unigrams, bigrams and word
    prefixes; the prefixes generalise to inflections absent from the labelled data.
    """
    code_points, offsets = flatten_code_points(pc.utf8_lower(texts))
    char_classes = _character_classes().take(code_points)
    starts, ends = _word_spans(char_classes == _WORD, offsets)
    is_boundary = char_classes == _BREAK
    is_boundary[1:] |= (char_classes[:-1] == _FULL_STOP) & (char_classes[1:] == _SPACE)
    is_first_word = np.zeros(len(starts) + 1, bool)
    is_first_word[
        np.searchsorted(starts, np.concatenate([offsets, np.flatnonzero(is_boundary)]))
    ] = True
    first_words = np.flatnonzero(is_first_word)
    word_sentence_ids = np.cumsum(is_first_word[:-1]) - 1
    text_ids = np.searchsorted(offsets, starts[first_words[:-1]], side="right") - 1

    hashes = SubstringHashes(code_points)
    unigrams = hashes.between(starts, ends)
    bigram_ends = np.flatnonzero(~is_first_word[:-1])
    bigrams = mix_hashes(
        unigrams[bigram_ends - 1] * np.uint64(3) + unigrams[bigram_ends]
    )
    occurrences = [
        (word_sentence_ids, unigrams),
        (word_sentence_ids[bigram_ends], bigrams),
    ]
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(ends - starts > length)
        stems = hashes.between(starts[long_words], starts[long_words] + length)
        occurrences.append((word_sentence_ids[long_words], stems))
    sentence_ids, features = map(np.concatenate, zip(*occurrences))
    return Sentences(
        texts=len(texts),
        owners=text_ids,
        starts=starts[first_words[:-1]] - offsets[text_ids],
        ends=ends[first_words[1:] - 1] - offsets[text_ids],
        holders=sentence_ids,
        features=(features >> 64 - FEATURE_BITS).view(np.int64),
    )


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    char_classes[np.strings.isalnum(characters)] = _WORD
    char_classes[np.strings.isspace(characters)] = _SPACE
    char_classes[[*map(ord, ".!?")]] = _FULL_STOP
    char_classes[[*map(ord, "\n。！？")]] = _BREAK
    return char_classes


def _word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
