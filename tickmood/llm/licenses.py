"""Detection of short license notices using fuzzy matching.

A notice that allows *k* edits is split into *k* + 1 seeds, so every match contains at least one
seed exactly. A single pass over the text finds all seeds, and only the surrounding words are
compared with the notice, using the ``regex`` library's fuzzy matching.
"""

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmood.llm.texts import select_document_texts


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the license ``label``.

    Up to ``max_edits`` insertions, deletions or substitutions are allowed, but the words in
    ``verbatim`` must match exactly: one edit turns version 2 into version 1, and two turn MIT into
    MPL.
    """

    label: str
    phrase: str
    max_edits: int = 0
    verbatim: tuple[str, ...] = ()


# Standard phrases from common licenses.
NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<label: string, phrase: string, "
    "word: long, start: long, end: long, edits: int, similarity: double>>"
)
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ordered ``matches``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Texts and phrases are
    normalized to ASCII-lowercased words separated by single spaces. A match spans whole words and
    includes its ``label`` and ``phrase``, the index of its first ``word``, its ``start`` and ``end``
    character offsets in the original text, its ``edits`` and its ``similarity`` from 0 to 1.

    Every exact match is reported. A fuzzy match is dropped if it overlaps a match with fewer edits,
    with ties going to the earlier start. Null and empty texts have no words and no matches.
    """
    if not notices or any(
        len(_normalize_text(notice.phrase)) <= notice.max_edits for notice in notices
    ):
        raise ValueError("notices are needed, each with more characters than edits")
    schema = StructType.fromDDL(_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            counts, matches = zip(
                *(finder.scan(text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch(
                [batch["doc_id"], counts, matches], to_arrow_schema(schema)
            )

    return select_document_texts(documents).mapInArrow(scan_batches, schema)


class NoticeFinder:
    """Matches notices using an Aho-Corasick seed index and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._phrases = [_normalize_text(notice.phrase) for notice in notices]
        self._patterns = []
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            num_seeds = notice.max_edits + 1
            patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}"
                for edits in range(num_seeds)
            )
            self._patterns.append([regex.compile(pattern) for pattern in patterns])
            for start, stop in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:stop]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, stop)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count and notice matches for a text."""
        normalized = _normalize_text(text)
        n_words = normalized.count(" ") + bool(normalized)
        candidates = {
            (notice_idx, end_idx + 1 - stop)
            for end_idx, seed_entries in self._seeds.iter(normalized)
            for notice_idx, stop in seed_entries
        }
        matches = (
            _drop_overlaps(self._verified(normalized, candidates)) if candidates else []
        )
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        return n_words, [
            {
                "label": self._notices[notice_idx].label,
                "phrase": self._notices[notice_idx].phrase,
                "word": start,
                "start": spans[start][0],
                "end": spans[stop - 1][1],
                "edits": edits,
                "similarity": 1 - edits / len(self._phrases[notice_idx]),
            }
            for edits, start, stop, notice_idx in sorted(
                matches, key=lambda match: match[1:]
            )
        ]

    def _verified(
        self, normalized: str, candidates: set[tuple[int, int]]
    ) -> set[tuple[int, ...]]:
        """Verify candidates, returning (edits, start word, exclusive stop word, notice index)."""
        words = normalized.split(" ")
        starts = [0, *accumulate(len(word) + 1 for word in words)]

        def words_near(offset: int, radius: int) -> range:
            return range(
                bisect_left(starts, offset - radius),
                bisect_right(starts, offset + radius),
            )

        matches = set()
        for notice_idx, offset in candidates:
            notice = self._notices[notice_idx]
            stop_offset = offset + len(self._phrases[notice_idx]) + 1
            for start in words_near(offset, notice.max_edits):
                for stop in words_near(stop_offset, notice.max_edits):
                    edits = self._edits(notice_idx, words[start:stop])
                    if edits is not None:
                        matches.add((edits, start, stop, notice_idx))
        return matches

    def _edits(self, notice_idx: int, words: list[str]) -> int | None:
        if not all(word in words for word in self._notices[notice_idx].verbatim):
            return None
        candidate = " ".join(words)
        patterns = enumerate(self._patterns[notice_idx])
        return next(
            (edits for edits, pattern in patterns if pattern.fullmatch(candidate)), None
        )


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _drop_overlaps(matches: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    selected, covered_words = [], set()
    for edits, start, stop, notice_idx in sorted(matches):
        if edits == 0 or covered_words.isdisjoint(range(start, stop)):
            selected.append((edits, start, stop, notice_idx))
            covered_words.update(range(start, stop))
    return selected
