"""Small test corpora, helpers and reference implementations. All texts are synthetic."""

import random
import string
import struct
from collections import Counter

from pyspark.sql.functions import lit

from tickmood.sources.tables import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest word bits bloom_word bloom_bits tag line lines root node cell count ids score "
    "verdict shard fingerprint draw toxic doc_key removed host path rule address parts block"
).split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE Straße İstanbul 東京 🙂 x y\x00z"),
    (6, "the same row, given twice"),
    (6, "the same row, given twice"),
    (None, "a row without any id"),
    (-7, "it's <|endoftext|> we'll see  \n\n "),
]


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS`` that the DataFrame does not already have."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(
        literal_table(spark, list(rows), "doc_id long, text string")
    )


def random_text(num_words, seed):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 9), k=num_words)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def packed(ids):
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count_row_values(df, *columns):
    """Count the occurrences of each combination of column values, converting lists to tuples."""
    rows = df.select(*columns).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def executed_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
