"""Pack documents into training sequences without splitting those that fit in one sequence.

This is best-fit packing as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tickmood.llm.bpe import encode_texts, id_count
from tickmood.llm.steps import stored
from tickmood.llm.texts import configure_python_workers
from tickmood.llm.vocabulary import ID_BYTES
from tickmood.operators.unions import union_by_name

SHARD_PIECES = 32_768

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int,
    eos_id: int,
    content: Callable[[Column], Column] = lambda ids: ids,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    The result has the columns of :func:`split_into_pieces` and :func:`pack_pieces`. Every document
    ends with ``eos_id``, so a null or empty text yields a piece containing only that id.
    ``content`` can map a piece's packed ids to a smaller, named column before it is materialised.
    """
    ids_with_eos = concat("ids", lit(eos_id.to_bytes(ID_BYTES, "little"))).alias("ids")
    pieces = split_into_pieces(
        encode_texts(documents, tokenizer).select("doc_id", ids_with_eos), capacity
    )
    projected = pieces.select("doc_id", "piece", "start", "length", content(col("ids")))
    return pack_pieces(projected, capacity, shard_pieces)


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split encoded documents into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` number, ``start``, ``length`` and packed ``ids``. Only a
    document's first piece can be partial. A document without ``ids`` yields no rows.
    """
    num_tokens = id_count("ids")
    first_end = (num_tokens - 1) % capacity + 1
    ends = posexplode(sequence(first_end, num_tokens, lit(capacity))).alias(
        "piece", "end"
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    byte_range = ((start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
    return (
        encoded.where(num_tokens > 0)
        .select("doc_id", "ids", ends)
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            substring("ids", *byte_range).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting any columns with those names.

    A piece whose ``length`` equals the capacity gets its own sequence and is not shuffled. The rest
    are hash-partitioned by ``doc_id`` and ``piece`` into shards of about ``shard_pieces``. Each
    shard is packed with best-fit decreasing, breaking ties by those two columns. A task keeps only
    the ids of its open sequences in memory, and shards of some ten thousand pieces waste barely
    more space than packing globally.
    """
    rows = stored(
        pieces.select(
            "length", struct("*").dropFields(*_PLACEMENT_COLUMNS).alias("row")
        )
    )
    full_pieces = rows.where(col("length") == capacity)
    partial_pieces = rows.where(col("length") != capacity)
    num_shards = max(1, math.ceil(partial_pieces.count() / shard_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * num_shards + shard)
                offsets.append(offset)
            yield pa.record_batch(
                [batch["row"], sequence_ids, offsets], ["row", *_PLACEMENT_COLUMNS]
            )

    # Negative ids avoid collisions with the sequence ids assigned within shards.
    full_sequences = full_pieces.select(
        "row", -1 - monotonically_increasing_id(), lit(0).cast("long")
    )
    full_sequences = full_sequences.toDF("row", *_PLACEMENT_COLUMNS)
    shard = pmod(xxhash64("row.doc_id", "row.piece"), lit(num_shards))
    sorted_pieces = (
        configure_python_workers(partial_pieces.withColumn("shard", shard))
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "row.doc_id", "row.piece")
    )
    return union_by_name(
        full_sequences, sorted_pieces.mapInArrow(pack_partition, full_sequences.schema)
    ).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``ids`` by ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Best-fit bin packer that tracks open bins in a segment tree, one leaf per remaining capacity.

    Each node stores the maximum free space of any bin in its subtree, so one descent from the root
    finds the best-fitting bin in O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item and return its bin id and its offset within that bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {self._capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._update(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
