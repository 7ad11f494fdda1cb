"""Tests for line deduplication against an all-pairs reference implementation."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    connected_components,
    random_text,
    count_row_values,
)
from tickmood.llm.line_dedup import drop_duplicate_lines
from tickmood.llm.minhash import LineSimilarity
from tickmood.llm.queries import fuzzy_line_dedup

OUTPUT_COLUMNS = "doc_id", "text", "removed_lines"


def shingles(line):
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_dedup(texts):
    """Compute the expected deduplicated rows for texts keyed by id. Assumes no blank lines."""
    shingle_sets = {
        line: shingles(line) for text in texts.values() for line in text.split("\n")
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    clusters = connected_components(shingle_sets, similar_pairs)
    seen = set()
    result = Counter()
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        retained_lines = []
        for line in lines:
            if clusters[line] not in seen:
                seen.add(clusters[line])
                retained_lines.append(line)
        result[doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)] += 1
    return result


def add_typos(line, num_edits, rng):
    characters = list(line)
    for position in rng.sample(range(len(line)), num_edits):
        characters[position] = rng.choice("XYZé")
    return "".join(characters)


@pytest.mark.parametrize("block_lines", [512, 8])
def test_near_duplicate_clusters_match_all_pairs_reference(strained, block_lines):
    rng = random.Random(1)
    variants = [random_text(40, seed) for seed in range(3)]
    for _ in range(350):
        variants.append(add_typos(rng.choice(variants[:60]), rng.randint(1, 5), rng))
    texts = {
        n: "\n".join([random_text(9, -n), *rng.choices(variants, k=2), "Menu"])
        for n in range(9, 300)
    }
    expected = reference_line_dedup(texts)
    high_recall_similarity = LineSimilarity(bands=40)
    deduped_df = drop_duplicate_lines(
        documents(strained, texts.items()), high_recall_similarity, block_lines
    )
    assert count_row_values(deduped_df, *OUTPUT_COLUMNS) == expected
    assert {removed_count for *_, removed_count in expected} >= {1, 2, 3}


def test_removes_only_duplicate_or_similar_lines_from_sample(
    spark, sample_dir, sample_texts
):
    deduped_rows = count_row_values(
        fuzzy_line_dedup(spark, sample_dir), *OUTPUT_COLUMNS
    )
    assert sorted(doc_id for doc_id, *_ in deduped_rows.elements()) == sorted(
        sample_texts
    )
    line_counts = Counter(
        line for _, text, _ in deduped_rows for line in text.split("\n") if line
    )
    assert set(line_counts.values()) == {1}
    shingle_sets = {
        line: shingles(line)
        for text in sample_texts.values()
        for line in text.split("\n")
    }
    removed_lines = shingle_sets.keys() - line_counts.keys()
    assert len(removed_lines) > 20
    for line in removed_lines:
        assert any(
            jaccard(shingle_sets[line], shingle_sets[other]) >= 0.8
            for other in shingle_sets
            if other != line
        )


@pytest.mark.parametrize("words", [5, 20, 200])
def test_lsh_banding_has_high_recall_at_threshold(words):
    lines = [random_text(words, seed) for seed in range(2000)]
    truncated_lines = [line[: len(line) - (len(line) - 7) // 5] for line in lines]
    keys, truncated_keys = (
        LineSimilarity().band_keys(pa.array(batch))
        for batch in (lines, truncated_lines)
    )
    assert (keys == truncated_keys).any(axis=1).mean() >= 0.99
    assert not (keys[1:] == keys[:-1]).any()


def test_deduplicates_lines_in_edge_case_rows(spark):
    long_line = random_text(150_000, 1)
    short_lines = [f"{n}" for n in range(60_000)]
    expected_changes = {
        (10, "One\n\nTwo\n \nTwo\n\ntwo"): ("\nTwo\n \n\ntwo", 2),
        (11, "the same row, given twice!"): ("", 1),
        (None, "Two\nThree"): ("Three", 1),
        (13, f"{long_line} and more\nend"): ("end", 1),
        (14, "\n".join(short_lines * 2)): ("\n".join(short_lines), len(short_lines)),
    }
    rows = [
        *EDGE_CASE_ROWS,
        (12, long_line),
        *expected_changes,
        (11, "the same row, given twice!"),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_duplicate_lines(
        input_df.withColumn("removed_lines", input_df.text)
    )
    assert deduped_df.columns == [*input_df.columns, "removed_lines"]
    assert count_row_values(deduped_df, *OUTPUT_COLUMNS, "row") == Counter(
        (doc_id, *expected_changes.get((doc_id, text), (text, 0)), "row")
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_row_values(
        drop_duplicate_lines(documents(spark, [])), *OUTPUT_COLUMNS
    )
