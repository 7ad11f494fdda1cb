"""Tests for exact deduplication."""

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    executed_plan,
    random_text,
    count_row_values,
)
from tests.support import assert_same_table
from tickmood.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickmood.llm.queries import exact_dedup
from tickmood.sql import render_query_sql

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = exact_dedup(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            result_df, connection.sql(render_query_sql(exact_dedup)).to_arrow_table()
        )
    assert not any(
        keyword in executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize("max_filter_words", [1, 1024])
def test_flags_duplicates_in_edge_case_rows(strained, max_filter_words):
    long_text = random_text(200_000, 1)
    case_variants = [
        (10, "oNE"),
        (None, "ONE"),
        (11, "é"),
        (12, "É"),
        (13, long_text),
        (14, long_text.upper()),
    ]
    input_df = documents(
        strained, [*EDGE_CASE_ROWS, *case_variants, (15, long_text + "!")]
    )
    assert count_row_values(
        find_exact_duplicates(input_df, max_filter_words=max_filter_words),
        *DEDUP_COLUMNS,
    ) == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (4, 10, 3, False): 1,
        (None, 10, 3, False): 1,
        (10, 10, 3, True): 1,
        (6, 6, 2, True): 2,
        (13, 14, 2, False): 1,
        (14, 14, 2, True): 1,
        **{
            (singleton_id, singleton_id, 1, True): 1
            for singleton_id in (None, -7, 3, 5, 11, 12, 15)
        },
    }


def test_dedup_preserves_columns_and_keeps_one_row_of_skewed_group(strained):
    input_df = documents(
        strained, ((n, "common" if n % 3 == 0 else f"text {n}") for n in range(3000))
    )
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert count_row_values(deduped_df, "doc_id") == {
        (n,): 1 for n in range(3000) if n % 3 or n == 2997
    }


def test_empty_input_returns_no_rows(spark):
    assert not count_row_values(
        find_exact_duplicates(documents(spark, [])), *DEDUP_COLUMNS
    )
