"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    connected_components,
    random_text,
    count_row_values,
)
from tickmood.llm.pivots import Pivots, find_similar_fingerprints
from tickmood.llm.queries import simhash_near_dedup
from tickmood.llm.simhash import drop_near_duplicates, simhash_clusters
from tickmood.sources.tables import literal_table


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_clusters(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def signed(value):
    return value - 2**64 * (value >= 2**63)


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    clusters = reference_clusters(fingerprints, 2)
    expected = {
        (doc_id, f"{value:016x}", clusters[doc_id]): 1
        for doc_id, value in fingerprints.items()
    }
    assert count_row_values(simhash_near_dedup(spark, sample_dir), "*") == expected


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 2048), (2, 2048), (2, 5), (3, 200)]
)
def test_dense_clusters_match_brute_force(strained, max_distance, cell_size):
    rng = random.Random(max_distance)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(1200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values[:40]) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {signed(value): value for value in values}
    fingerprints_df = literal_table(
        strained, [*zip(map(signed, values))], "fingerprint long"
    )
    edges = count_row_values(
        find_similar_fingerprints(fingerprints_df, max_distance, cell_size), "*"
    )
    assert connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, max_distance
    )


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4))
def test_similar_fingerprints_share_a_cell_and_have_close_pivot_tables(
    value, flipped_bits
):
    pair = np.array(
        [signed(value), signed(value ^ sum(1 << bit for bit in flipped_bits))]
    )
    pivots = Pivots(max_distance=len(flipped_bits))
    assert np.equal(*pivots.cells(pair)).any()
    assert np.abs(np.subtract(*pivots.tables(pair))).max() <= len(flipped_bits)


def test_random_fingerprints_have_few_cell_collisions():
    cells = Pivots(2).cells(np.random.default_rng(1).integers(-(2**63), 2**63, 50_000))
    assert cells.size - len(np.unique(cells)) < 50


def test_edge_case_rows_get_expected_clusters(spark):
    long_text = random_text(70_000, 1)
    rows = [*EDGE_CASE_ROWS, (None, "ONE"), (20, long_text), (21, long_text + " more")]
    cluster_ids = {
        None: 1,
        "": 1,
        EDGE_CASE_ROWS[2][1]: 1,
        "ONE": 4,
        long_text + " more": 20,
    }
    assert count_row_values(simhash_clusters(documents(spark, rows)), "*") == Counter(
        (doc_id, signed(reference_fingerprint(text)), cluster_ids.get(text, doc_id))
        for doc_id, text in rows
    )


def test_deduplication_preserves_columns_and_keeps_one_row_of_large_cluster(strained):
    docs_df = documents(
        strained, ((n, random_text(30, n if n % 3 else 0)) for n in range(900))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_values(deduplicated_df, "doc_id") == {
        (n,): 1 for n in range(900) if n % 3 or n == 0
    }


def test_empty_input_returns_no_rows(spark):
    assert not count_row_values(simhash_clusters(documents(spark, [])), "*")
