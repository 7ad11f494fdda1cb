"""Word tokenization for post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
)

from tickmood.functions.columns import ColumnOrName

NEGATION_MARK = "~"

_WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def _normalize_text(text: ColumnOrName) -> Column:
    # Lowercase after finding word boundaries, because lowercasing can add combining marks.
    return lower(regexp_replace(coalesce(text, lit("")), _WORD_SEPARATOR, " "))


def _split_words(normalized_text: Column) -> Column:
    return array_remove(split(normalized_text, " "), "")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits; null yields no tokens."""
    return _split_words(_normalize_text(text))


def words_with_negation(text: ColumnOrName) -> Column:
    """Like :func:`words`, but prefix each word directly after "not" with ``NEGATION_MARK``."""
    normalized_text = concat(lit(" "), trim(_normalize_text(text)))
    return _split_words(
        regexp_replace(normalized_text, " (?<= not )", f" {NEGATION_MARK}")
    )
