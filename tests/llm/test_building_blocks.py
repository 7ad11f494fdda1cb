"""Tests for the Bloom filters, union-find and array helpers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tests.llm.corpus import connected_components
from tests.support import to_dict_by_key
from tickmood.llm.arrays import (
    SubstringHashes,
    flatten_code_points,
    slice_by_bytes,
    rebatch_by_key,
)
from tickmood.llm.bloom import BloomFilter, without
from tickmood.llm.components import union_find
from tickmood.sources.tables import literal_table


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).union(spark.range(300)).union(spark.range(100))
    bloom = BloomFilter.of_repeats(keys_df, "id")
    candidates = [row.id for row in bloom.possible(keys_df, "id").collect()]
    assert sum(key < 300 for key in candidates) == 700
    assert len(candidates) < 700 + 400
    assert bloom.impossible(keys_df, "id").count() == 20_400 - len(candidates)


def test_saturated_filter_respects_size_limit_without_false_negatives(spark):
    keys_df = spark.range(5000)
    bloom = BloomFilter.of_keys(keys_df, "id", max_words=20)
    assert bloom.blocks.select(explode("bloom_words")).count() <= 20
    assert bloom.possible(keys_df, "id").count() == 5000


def test_without_is_an_exact_anti_join(spark):
    df = spark.range(30_000)
    unmatched_df = without(df, df.where("id % 3 = 0"), "id")
    assert unmatched_df.agg(count("*"), F.min(col("id") % 3)).first() == (20_000, 1)


@pytest.mark.parametrize("links_per_shard", [150, 10_000])
def test_union_find_handles_chain_star_and_random_graphs(strained, links_per_shard):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((9999, leaf) for leaf in range(1000, 1300))]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    edges_df = literal_table(
        strained, [*edges, edges[0], (5000, 5000), (None, 1)], "a long, b long"
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = to_dict_by_key(union_find(edges_df, links_per_shard), "node", "root")
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_groups_are_never_split_between_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = pa.table({"key": keys}).to_batches(3)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1], [2, 2, 2, 2, 2, 3], [4, 4]]


def test_slice_by_bytes_keeps_texts_intact_and_ordered():
    texts = ["", "abc", "d" * 50, "", "e", "f"]
    slices = [part.to_pylist() for part in slice_by_bytes(pa.array(texts), 10)]
    assert slices == [texts[:3], texts[3:]]


def test_substring_hashes_are_position_independent():
    code_points, offsets = flatten_code_points(
        pa.array(["x", "né🙂", "né🙂", "né", "né\x00"])[1:]
    )
    hashes = SubstringHashes(code_points).between(offsets[:-1], offsets[1:])
    assert hashes[0] == hashes[1] and len(np.unique(hashes)) == 3
