"""Tests for licence notice detection. The misspelled texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    executed_plan,
    random_text,
    count_row_values,
)
from tests.support import records
from tickmood.llm.licenses import NOTICES, Notice, NoticeFinder, find_notices
from tickmood.llm.queries import license_scan

BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for diagonal, up, target_char in zip(prev_costs, prev_costs[1:], target):
            costs.append(
                min(diagonal + (source_char != target_char), up + 1, costs[-1] + 1)
            )
    return costs[-1]


def test_sample_notice_positions_match_naive_scan(spark, sample_dir, sample_texts):
    rows = records(license_scan(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        words = reference_words(sample_texts[row["doc_id"]])
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in BASE_NOTICES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        position_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = sorted({label for _, label in matches})
        assert tuple(row.values())[1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert {"gpl", "mit", ""} <= {row["labels"] for row in rows}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é🙂 Under\n the  MIT-Licence.", [("mit", "Under\n the  MIT-Licence", 1)]),
        ("Apach eLicense, Version 2.0", [("apache-2", "Apach eLicense, Version 2", 2)]),
        ("xunder the mit license", [("mit", "xunder the mit license", 1)]),
        (
            "CC BY-NC cc_by_nc",
            [("cc-by-nc", "CC BY-NC", 0), ("cc-by-nc", "cc_by_nc", 0)],
        ),
        ("Apache License, Version 1.1 or under the MPL license or acc by nc", []),
        ("undr teh mit licence", []),
    ],
)
def test_matches_report_span_and_edit_distance(text, expected):
    _, matches = NoticeFinder(NOTICES).scan(text)
    assert [
        (m["label"], text[m["start"] : m["end"]], m["edits"]) for m in matches
    ] == expected


def test_seeded_search_finds_all_matches_within_max_edit_distance():
    rng = random.Random(1)
    phrase = "gnu general public license"
    finder = NoticeFinder([Notice("gpl", phrase, 3)])
    distance_counts = Counter()
    for _ in range(400):
        mutated = phrase
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(mutated) + 1)
            suffix = mutated[position + rng.randint(0, 1) :]
            mutated = mutated[:position] + rng.choice(["", "x", " ", "é"]) + suffix
        words = reference_words(f"see a {mutated} v 3")
        spans = (
            words[a:b] for a in range(len(words)) for b in range(a, len(words) + 1)
        )
        min_distance = min(edit_distance(" ".join(span), phrase) for span in spans)
        actual = [match["edits"] for match in finder.scan(" ".join(words))[1]]
        assert actual == ([min_distance] if min_distance <= 3 else [])
        distance_counts[min_distance] += 1
    assert distance_counts.keys() >= {0, 1, 2, 3, 4}


def test_edge_case_and_long_texts_are_fully_scanned_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(300_000, 1) + " cc by nc"),
        (21, "CC BY NC " * 20_000),
    ]
    expected_positions = {20: (300_000,), 21: tuple(range(0, 60_000, 3))}
    notices_df = find_notices(documents(spark, rows))
    assert "Exchange" not in executed_plan(notices_df)
    assert count_row_values(notices_df, "doc_id", "n_words", "matches.word") == Counter(
        (doc_id, len(reference_words(text)), expected_positions.get(doc_id, ()))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_row_values(find_notices(documents(spark, [])), "doc_id")
