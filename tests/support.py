"""Helpers shared by the tests."""

import csv
import gzip
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refrainery.execution import checkpoint, get_shared_dir
from refrainery.sources.tables import SCHEMAS


def create_arrow_table(schema, rows):
    """Build an Arrow table from rows; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_lyrics_df(spark, lyrics, first_id=1):
    return create_df(
        spark,
        "songs",
        [
            (i, f"song {i}", f"composer {i}", text)
            for i, text in enumerate(lyrics, first_id)
        ],
    )


def write_tables(folder, **tables):
    """Write each input table missing from ``folder`` as Parquet, leaving it empty if no rows are given."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if not path.exists():
            pq.write_table(create_arrow_table(name, tables.get(name, [])), path)
    return str(folder)


def read_table_rows(folder, name):
    return _to_tuples(pq.read_table(f"{folder}/{name}.parquet"))


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows(df, expected):
    _assert_rows_equal(_to_tuples(df.toArrow()), expected)


def assert_dataframes_equal(actual, expected):
    assert actual.columns == expected.columns
    assert_rows(actual, _to_tuples(expected.toArrow()))


def run_sql(sql, folder):
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql, folder):
    return _to_tuples(run_sql(sql, folder))


def assert_matches_sql(df, sql, folder):
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    _assert_rows_equal(_to_tuples(actual.cast(expected.schema)), _to_tuples(expected))
    return len(actual)


def read_csv_report(folder):
    """Read the single CSV part file in ``folder``, including its header row."""
    (path,) = Path(folder).glob("part-*")
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "rt", encoding="utf-8", newline=""
    ) as csv_file:
        return list(csv.reader(csv_file))


def read_ranking_lines(folder):
    text = "".join(
        path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("part-*"))
    )
    return [line.split("\t") for line in text.split("\n")[:-1]]


def words_of(text):
    return re.findall(r"[^\t-\r ]+", (text or "").lower())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def side_by_side(request, spark, folder):
    """Submit the ``job`` of each selected test in a module to a thread pool, since small jobs mostly wait."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: checkpoint(job(spark, folder)), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def stored_tables(spark):
    """Yield a list populated on exit with (rows, bytes) for each intermediate Parquet table written in the block."""
    folder = Path(urlparse(get_shared_dir(spark)).path)
    sizes = []
    existing_dirs = set(folder.glob("table-*"))
    yield sizes
    for table_dir in set(folder.glob("table-*")) - existing_dirs:
        files = list(table_dir.glob("*.parquet"))
        sizes.append(
            (
                sum(pq.read_metadata(f).num_rows for f in files),
                sum(f.stat().st_size for f in files),
            )
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    null_safe_keys = [
        (value is not None, str(value) if isinstance(value, list) else value)
        for value in row
    ]
    return sorted(null_safe_keys, key=lambda item: isinstance(item[1], float))


def _assert_rows_equal(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-13) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)
