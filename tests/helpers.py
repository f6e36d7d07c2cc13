"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacantia import schema


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


RUN_TIMESTAMP = utc("2026-07-06 15:20:32")


def table(spark, columns, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = columns if isinstance(columns, StructType) else StructType.fromDDL(columns)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_posting(id, **fields):
    """Build a raw posting row with defaults for the required columns."""
    defaults = {
        "search_category": "it-jobs",
        "source_page": "p1",
        "extracted_at": RUN_TIMESTAMP,
    }
    return {"id": str(id), **defaults, **fields}


def postings(spark, *rows):
    return table(spark, schema.POSTINGS_SCHEMA, rows)


def make_postings_df(spark, column, values):
    """Create a DataFrame with one posting for each value of ``column``."""
    return postings(
        spark, *(make_posting(i, **{column: value}) for i, value in enumerate(values))
    )


def make_page_filename(page=1, category="it-jobs", stamp="20260706_152032"):
    return f"board_{category}_p{page}_{stamp}.json"


def make_page_json(*records, **envelope):
    return json.dumps(
        {**envelope, "results": list(records)}, indent=2, ensure_ascii=False
    )


def files(spark, contents):
    """Create a DataFrame of files from a mapping of path to text."""
    return table(spark, "file_path string, payload string", contents.items())


def write_files(output_dir, contents):
    """Write files to ``output_dir`` from a mapping of relative path to text."""
    for path, text in contents.items():
        target = Path(output_dir) / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    return str(output_dir)


def collect_rows(df, *columns):
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted_rows(df, *columns):
    return sorted(collect_rows(df, *columns), key=_sort_key)


def collect_single_row(df):
    (row,) = collect_rows(df)
    return dict(zip(df.columns, row))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df, statement, data_dir):
    """Assert that column names, types and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, _normalise_type(f.type)) for f in actual.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def _normalise_type(data_type):
    if pa.types.is_list(data_type):
        return [_normalise_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _arrow_to_tuples(result):
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    # Sort on doubles last, so rounding error cannot reorder rows that differ in other columns.
    exact = [
        v.isoformat() if isinstance(v, date) else repr(v)
        for v in row
        if type(v) is not float
    ]
    return exact, [(v is None, v or 0.0) for v in row if v is None or type(v) is float]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
