"""Helpers for building small test tables and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickmood.models.staging import stage
from tickmood.schemas import (
    PRICE_FEED,
    RAW_PRICES,
    RAW_SENTIMENT,
    SENTIMENT_FEED,
    TABLE_SCHEMAS,
)
from tickmood.sources.tables import literal_table
from tickmood.sql import expand_shared_ctes

START = datetime(2025, 3, 30, 1, 50)
TRACKED = [("AAA", "Triple A", "AAA"), ("BBB", "Triple B", "BBB")]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def tick(seq, seconds, price, ticker="AAA", volume=1.0, landed=None):
    """Build a price landing table row. Ingestion time defaults to the event time."""
    landed_at = at(landed if landed is not None else seconds or 0)
    return seq, at(seconds), ticker, price, volume, landed_at


def post(seq, seconds, score, tag="AAA", text="some text", landed=None):
    """Build a sentiment landing table row. Ingestion time defaults to the event time."""
    landed_at = at(landed if landed is not None else seconds or 0)
    return seq, at(seconds), tag, text, score, "scorer", landed_at


def message(offset, value, topic="market_prices", key=b"AAA"):
    """Build a message table row, serializing ``value`` as JSON if it is a dictionary."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return topic, 0, offset, key, payload, at(offset)


def write_tables(data_dir, **tables):
    """Append the given rows to each named table in ``data_dir`` as one Parquet file."""
    for name, rows in tables.items():
        fields = [field.split() for field in TABLE_SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a running stream never reads a partially written file.
        pq.write_table(pa.Table.from_pylist(row_dicts, schema), table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(expand_shared_ctes(statement)).to_arrow_table()


def selected_cases(request):
    """Return the ``case`` of each selected test in the module that uses the requesting fixture."""
    return [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]


@contextmanager
def in_background(compute, cases):
    """Run ``compute`` for each case in a thread pool and yield the futures, keyed by case.

    Spark jobs on small data are mostly idle, so running them concurrently speeds up the suite.
    """
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(compute, case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)


class ScenarioRunner(dict):
    """Registry of slow scenarios run concurrently, each given a session and an empty directory."""

    def add(self, scenario):
        """Register the decorated scenario under its function name."""
        self[scenario.__name__] = scenario

    def fixture(self):
        """Create a fixture that yields a future for each selected scenario."""

        @pytest.fixture(scope="module")
        def outcomes(request, spark, tmp_path_factory):
            tmp_dirs = {
                case: tmp_path_factory.mktemp("check")
                for case in selected_cases(request)
            }
            with in_background(
                lambda case: self[case](spark, tmp_dirs[case]), tmp_dirs
            ) as futures:
                yield futures

        return outcomes


def staged_ticks(spark, *rows):
    """Build a staged ticks DataFrame from :func:`tick` rows."""
    return stage(literal_table(spark, rows, TABLE_SCHEMAS[RAW_PRICES]), PRICE_FEED)


def staged_posts(spark, *rows):
    """Build a staged posts DataFrame from :func:`post` rows."""
    return stage(
        literal_table(spark, rows, TABLE_SCHEMAS[RAW_SENTIMENT]), SENTIMENT_FEED
    )


def records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return _as_arrow(result).to_pylist()


def to_dict_by_key(result, key, value):
    """Return a dictionary mapping column ``key`` to column ``value``. Keys must be unique."""
    rows = records(result)
    values_by_key = {row[key]: row[value] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table):
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row):
        non_floats = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return non_floats, [
            "" if value is None else repr(round(value, 8) + 0.0) for value in floats
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
