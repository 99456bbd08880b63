"""Test helpers for building small DataFrames and comparing results with reference SQL."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rentframe.operators.joins import BROADCAST_BYTES_SETTING
from rentframe.operators.ordering import GROUP_ROWS_SETTING
from rentframe.queries.statements import build_statement
from rentframe.sources.tables import create_small_table

NAN = float("nan")

# Force the large-table code paths by making every size check fail.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    GROUP_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df_from_records(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return create_small_table(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def values(df: DataFrame, column_name: str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[column_name] for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows into a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_read_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the number of rows each task read from files and shuffles."""
    metrics = collect_task_metrics(spark, action)
    return [
        task.inputMetrics().recordsRead() + task.shuffleReadMetrics().recordsRead()
        for task in metrics
    ]


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows scanned from tables."""
    return sum(
        task.inputMetrics().recordsRead()
        for task in collect_task_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle bytes written."""
    return sum(
        task.shuffleWriteMetrics().bytesWritten()
        for task in collect_task_metrics(spark, action)
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the noop sink."""
    df.write.format("noop").mode("overwrite").save()


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the Spark metrics for each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    return database(data_dir).cursor().sql(build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column names, types and rows match the result of the named reference query."""
    expected = run_reference_sql(data_dir, query_name)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in _get_spark_schema(expected)
    ]
    assert_same_rows(_as_tuples(df.toArrow()), _as_tuples(expected))


def _get_spark_schema(table: pa.Table) -> StructType:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True)


def _as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list:
    """Build a nulls-last sort key, rounding floats so that rows differing only by floating-point error align."""
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]
