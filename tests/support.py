"""Helpers for building test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wordtide.cli import JOBS
from wordtide.sources.schemas import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_tweet(tweet_id, offset_seconds, text, user_id=1, delay=0):
    return (
        tweet_id,
        at(offset_seconds),
        at(offset_seconds + delay),
        user_id,
        "ko",
        text,
    )


def make_poll(site, poll_id, *posts):
    """Build the ``listings`` rows for one poll from ``(post_id, title)`` pairs."""
    return [
        (poll_id, site, at(21 * poll_id), i, post_id, title)
        for i, (post_id, title) in enumerate(posts)
    ]


def create_arrow_table(schema, rows):
    """Create an Arrow table. ``schema`` is an input table name or a DDL string (``name type, ...``)."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, SCHEMAS.get(schema, schema).split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_input_file(data_dir, table_name, rows):
    """Append rows or an Arrow table to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_input_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def stored(data_dir, table_name):
    """Read the rows of an input table as tuples."""
    return collect_rows(pq.read_table(Path(data_dir, f"{table_name}.parquet")))


def read_text_lines(directory):
    """Read the lines of all part files under a directory, in path order."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = _to_arrow(result)
    selected = [table[name] for name in columns or table.column_names]
    normalized = [
        c.cast(_ARROW_TYPES["timestamp"]) if pa.types.is_timestamp(c.type) else c
        for c in selected
    ]
    return list(zip(*(column.to_pylist() for column in normalized)))


def assert_rows_equal(result, expected):
    """Assert that the result contains exactly the expected rows, in any order."""
    assert Counter(collect_rows(result)) == Counter(expected)


def get_reference_sql(job_name):
    """Return a job's reference SQL, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(result, expected):
    """Assert that column names, types and rows match.

    The ``doc`` column is compared as JSON, and floating-point columns with a relative tolerance of 1e-9.
    """
    actual = _to_arrow(result)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_rows = _normalize_rows(actual, exact_columns)
    expected_rows = _normalize_rows(expected, exact_columns)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
    for name in set(actual.column_names) - set(exact_columns):
        expected_values = dict(zip(expected_rows, expected[name].to_pylist()))
        for key, value in zip(actual_rows, actual[name].to_pylist()):
            assert math.isclose(value, expected_values[key], rel_tol=1e-9), (name, key)


def assert_matches_reference_sql(result, job_name, data_dir):
    """Assert that the result matches the job's reference SQL run on the tables in ``data_dir``."""
    assert_tables_equal(result, run_sql(get_reference_sql(job_name), data_dir))


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_schema(table):
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]


def _normalize_rows(table, columns):
    if "doc" in columns:
        documents = [
            doc and json.dumps(json.loads(doc)) for doc in table["doc"].to_pylist()
        ]
        table = table.drop_columns("doc").append_column(
            "doc", pa.array(documents, pa.string())
        )
    return collect_rows(table, *columns)
