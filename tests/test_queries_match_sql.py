"""Tests that each query matches its reference SQL on sample, edge-case and empty datasets."""

import pytest

from tests.support import assert_same_table, in_background, run_sql, selected_cases
from tickmood.catalog import CATALOG
from tickmood.sql import render_query_sql

QUERIES_WITH_SQL = [name for name, query in CATALOG.items() if render_query_sql(query)]
CASES = [
    (name, dataset)
    for dataset in ("sample", "awkward", "empty")
    for name in QUERIES_WITH_SQL
]
CASES_WITHOUT_SQL = [
    (name, "empty") for name in CATALOG if name not in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def results(request, setups):
    def run_case(case):
        name, dataset = case
        return CATALOG[name](*setups[dataset]).toArrow()

    with in_background(run_case, selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(case, results, setups):
    name, dataset = case
    actual = results[case].result()
    assert_same_table(
        actual, run_sql(setups[dataset][1], render_query_sql(CATALOG[name]))
    )
    assert actual.num_rows > 0 or dataset == "empty"
