"""Helpers that write test tables, run SQL on them and compare results."""

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import import_module
from itertools import product
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quoteloom.plans.shared_sql import DAILY_RETURNS_CTE
from quoteloom.sources.files import Location
from quoteloom.sources.tables import SCHEMAS, get_table_schema

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parametrize_datasets(datasets: Sequence[str], *plans: Callable):
    """Parametrize a test over each plan and named dataset; see the ``result`` fixture."""
    return pytest.mark.parametrize(("plan", "data"), list(product(plans, datasets)))


def parametrize_all_datasets(*plans: Callable):
    """Parametrize a test over each plan and the sample, edge-case and empty datasets."""
    return parametrize_datasets(["sample", "awkward", "empty"], *plans)


def sql_for(plan: Callable) -> str | None:
    """Return the reference SQL defined in the plan's module, or None if there is none."""
    return getattr(import_module(plan.__module__), f"{plan.__name__.upper()}_SQL", None)


def utc(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_arrow_schema(table_name: str) -> pa.Schema:
    """Return the declared schema of an input table as an Arrow schema."""
    fields = (field.split() for field in get_table_schema(table_name).split(","))
    return pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields])


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Append rows to each table, round-robin across new Parquet files. Missing fields are null."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            table = pa.Table.from_pylist(
                rows[file_index::files], get_arrow_schema(name)
            )
            pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "**" / "*.parquet" if path.is_dir() else path
            is_table = path.stem in SCHEMAS or path.stem.startswith("wide_")
            if is_table and (path.is_file() or any(path.rglob("*.parquet"))):
                conn.read_parquet(str(file_glob), hive_partitioning=False).create_view(
                    path.stem
                )
        return pa.table(conn.sql(sql))


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot daily log returns to one row per day and one column per instrument, NaN if missing."""
    returns = run_sql(
        f"WITH {DAILY_RETURNS_CTE} SELECT * FROM returns", data_dir
    ).to_pandas()
    return returns.pivot(
        index="day", columns="instrument", values="log_return"
    ).sort_index()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(before: Sequence[str] = (), after: Sequence[str] = ()):
    """Simulate a crash before or after publishing a matching file, once per given path substring."""
    pending = {"before": set(before), "after": set(after)}
    original_publish = Location.publish_text

    def crash_if_matched(phase: str, path: str) -> None:
        for substring in pending[phase].copy():
            if substring in path:
                pending[phase].remove(substring)
                raise Stop(f"{phase} {path}")

    def publish_or_crash(location: Location, text: str) -> None:
        crash_if_matched("before", str(location))
        original_publish(location, text)
        crash_if_matched("after", str(location))

    with patch.object(Location, "publish_text", publish_or_crash):
        yield


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Floats use a tolerance; NaN is distinct from null."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert got.keys() == want.keys()
        assert all(
            _is_close(got[name], want[name]) for name in want
        ), f"{got} is not {want}"


def _order(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
