"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.sources.datasets import SCHEMAS


def make_arrow_table(ddl_or_dataset: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or dataset name. Omitted fields are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(ddl_or_dataset, ddl_or_dataset))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, ddl_or_dataset: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from the same inputs as :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(ddl_or_dataset, rows),
        StructType.fromDDL(SCHEMAS.get(ddl_or_dataset, ddl_or_dataset)),
    )


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as tuples sorted by Spark."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    aliases = [f"c{index}" for index in range(len(selected_df.columns))]
    return [
        tuple(row)
        for row in selected_df.toDF(*aliases)
        .repartition(1)
        .sortWithinPartitions(*aliases)
        .collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def submit_test_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work(session, **params)`` for every selected test that uses the requesting fixture.

    Jobs on tiny inputs spend most of their time waiting, so they run concurrently, each in its own
    session. Yields the futures keyed by test node id.
    """

    def run_in_new_session(params: dict) -> object:
        return work(spark.newSession(), **params)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.nodeid: pool.submit(run_in_new_session, item.callspec.params)
            for item in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB over the Parquet datasets in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, regardless of how they were computed."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert actual.num_rows == expected.num_rows
