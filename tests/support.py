"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import itertools
import json
import math
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.plain_sql import build_statement
from skytally.sources.files import Location
from skytally.sources.schemas import SOURCE_SCHEMAS


def collect_dicts(result):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_tuples(result, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]


def run_reference_sql(query_name, source_dir):
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table, schema in SOURCE_SCHEMAS.items():
            arrow_table = pq.read_table(
                f"{source_dir}/{table}.parquet", schema=to_arrow_schema(schema)
            )
            conn.register(table, arrow_table)
        return conn.sql(build_statement(query_name)).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(collect_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_key(row):
    null_flags = [value is None for value in row.values()]
    exact_values = [
        value for value in row.values() if not isinstance(value, float | None)
    ]
    return (
        null_flags,
        exact_values,
        [value for value in row.values() if isinstance(value, float)],
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def rows_moved(spark, log_dir):
    """Yield a dict of row counts for the block, populated from the Spark event log on exit.

    Keys are `read` and `written` (file I/O), `shuffled`, and `received` (max shuffle read per task).
    """
    jvm, context = spark._jvm, spark._jsc.sc()
    row_counts = dict.fromkeys(["read", "written", "shuffled", "received"], 0)
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = (jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *listener_args, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            row_counts["received"] = max(row_counts["received"], shuffle_read)


def crash_before_publish(table, skip=0):
    """Inject and expect a crash after a load of `table` is written but before it is published.

    The first `skip` loads of that table succeed.
    """
    return _inject_crash(table, skip, published=False)


def crash_after_publish(table):
    """Inject and expect a crash immediately after a load of `table` is published."""
    return _inject_crash(table, 0, published=True)


@contextmanager
def _inject_crash(table, skip, published):
    publish = Location.rename_if_free
    attempts = itertools.count()

    def publish_or_crash(staged, target):
        if f"/{table}/manifest-" not in target.path or next(attempts) < skip:
            return publish(staged, target)
        if published:
            publish(staged, target)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Location, "rename_if_free", publish_or_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
