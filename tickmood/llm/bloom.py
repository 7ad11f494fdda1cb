"""Bloom filters built from DataFrame operations, used to let most rows bypass a shuffle.

Each key sets four bits in one 64-bit word, so a filter is a table of word blocks and a lookup is a
single broadcast join. Filter size is capped at ``max_words`` words regardless of the input, about
50 MB by default. Above roughly ten keys per word the false positive rate climbs, which increases
shuffle volume but never affects results.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName
from tickmood.llm.steps import stored
from tickmood.operators.unions import union_by_name

MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_WORDS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words, stored as ``bloom_words`` per non-empty ``bloom_block``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key in ``df``. The input is scanned twice."""
        return cls._folded(df.select(_word(key, 1 << 48), _bit_mask(key)), max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key that occurs more than once.

        All keys are first inserted into a distributed filter with one word per row. Only bits set
        more than once are retained, and few words have enough of them to match a key.
        """
        entries = df.select(_word(key, _next_power_of_two(df.count())), _bit_mask(key))
        set_bits = bit_or("bits")
        odd_bits = bit_xor("bits")
        even_bits = set_bits.bitwiseXOR(odd_bits)
        # Parity finds the repeated bits unless one was set 3+ times, which the total count detects.
        is_exact = (
            bit_count(set_bits) + bit_count(even_bits) == count("*") * _BITS_PER_KEY
        )
        repeated = entries.groupBy("word").agg(
            when(is_exact, even_bits).otherwise(set_bits).alias("bits")
        )
        return cls._folded(
            stored(repeated.where(bit_count("bits") >= _BITS_PER_KEY)), max_words
        )

    @classmethod
    def _folded(cls, entries: DataFrame, max_words: int) -> "BloomFilter":
        target_size = _next_power_of_two(entries.count() // _KEYS_PER_WORD)
        size = min(target_size, 1 << (max_words.bit_length() - 1))
        block, offset = _block_and_offset(col("word") % size)
        words = [
            bit_or(when(offset == n, col("bits"))) for n in range(_WORDS_PER_BLOCK)
        ]
        blocks = entries.groupBy(block).agg(array(words))
        return cls(blocks.toDF("bloom_block", "bloom_words"), size)

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        return self._joined(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely absent; the complement of :meth:`possible`."""
        return self._joined(df, key, "left_anti")

    def marked(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column flagging the rows that :meth:`possible` would return."""
        might_contain = col("bloom_block").isNotNull().alias(flag_col)
        return self._joined(df, key, "left").select(*df.columns, might_contain)

    def _joined(self, df: DataFrame, key: str, how: str) -> DataFrame:
        blocks = broadcast(self.blocks)
        mask = _bit_mask(df[key])
        block, offset = _block_and_offset(_word(df[key], self.size))
        has_bits = blocks["bloom_words"][offset].bitwiseAND(mask) == mask
        return df.join(blocks, (blocks["bloom_block"] == block) & has_bits, how)


def without(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join on ``key``, using a Bloom filter to shuffle only the rows that might match."""
    keys = stored(excluded.select(key))
    bloom = BloomFilter.of_keys(keys, key)
    candidates = bloom.possible(df, key)
    false_positives = candidates.join(keys, candidates[key] == keys[key], "left_anti")
    return union_by_name(bloom.impossible(df, key), false_positives)


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(0, minimum - 1).bit_length()


def _word(key: ColumnOrName, size: int) -> Column:
    return (shiftrightunsigned(xxhash64(key), 16) % size).alias("word")


def _block_and_offset(word: Column) -> tuple[Column, Column]:
    offset = word % _WORDS_PER_BLOCK
    return word - offset, offset.cast("int")


def _bit_mask(key: ColumnOrName) -> Column:
    """Build a mask with one bit per 16-bit lane, selected by the low 16 bits of the key's hash."""

    def lane_mask(lane: int) -> Column:
        offset = shiftright(xxhash64(key), 4 * lane).bitwiseAND(15).cast("int")
        return call_function("shiftleft", lit(1 << 16 * lane).cast("long"), offset)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(lane_mask, range(_BITS_PER_KEY))
    ).alias("bits")
