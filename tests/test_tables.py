"""Tests for source schema validation, scratch storage and the write-audit-publish pattern."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skytally.errors import (
    ConcurrentWriteError,
    RowCountError,
    SchemaMismatchError,
    SkytallyError,
)
from skytally.session import default_settings
from skytally.sources.feeds import Sources
from skytally.sources.files import Location
from skytally.sources.schemas import DATE, LONG, schema
from skytally.sources.scratch import materialize, scratch_scope, get_shared_folder
from skytally.sources.tables import LOAD_TIME, Load, Table, TableSpec
from tests.support import crash_before_publish, collect_tuples

NUMBERS_SPEC = TableSpec(
    "numbers", schema(id=LONG, departure_date=DATE), ("id",), by_month=True
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(Location(spark, tmp_path), NUMBERS_SPEC)


@pytest.fixture
def dated(spark):
    """Return a `spark.range` wrapper that adds a departure date in month `1 + id div 10`."""
    departure_date_expr = "make_date(2016, 1 + id div 10, 1) AS departure_date"
    return lambda *range_args: spark.range(*range_args).selectExpr(
        "id", departure_date_expr
    )


def collect_sorted_ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


def test_append_is_idempotent_per_load(dated, table):
    assert not table.exists() and table.read().isEmpty()
    table.append(dated(3), Load("stream", 0))
    table.append(dated(3, 5), Load("stream", 1))
    assert collect_sorted_ids(table.append(dated(50), Load("stream", 1))) == [3, 4]
    table.append(dated(50), Load("stream", 0))
    table.append(dated(1), Load("another writer"))
    assert collect_sorted_ids(table.read()) == [0, 0, 1, 2, 3, 4]
    assert table.read(load_time=True).where(F.col(LOAD_TIME).isNull()).isEmpty()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    dated, table
):
    table.replace(dated(0, 30, 5))
    snapshot_df = table.read()
    january_files = table.read([201601]).inputFiles()
    table.replace(dated(11, 12), months=[201602, 201603])
    assert collect_sorted_ids(table.read()) == [0, 5, 11]
    assert table.read([201601]).inputFiles() == january_files
    assert collect_sorted_ids(snapshot_df) == [0, 5, 10, 15, 20, 25]


def test_interrupted_or_invalid_write_publishes_nothing(dated, table):
    table.replace(dated(2))
    with crash_before_publish("numbers"):
        table.replace(dated(9))
    with pytest.raises(RowCountError):
        table.append(dated(9), Load("delivery"), expect_rows=8)
    with pytest.raises(SchemaMismatchError):
        table.append(dated(1).withColumn("id", F.lit("one")), Load("delivery"))
    assert collect_sorted_ids(table.read()) == [0, 1]
    assert not table.has(Load("delivery"))
    assert len(table.unused_folders()) == 2


def test_append_detects_concurrent_write(spark, dated, table):
    other_writer = Table(
        Location(spark, Path(table.location.path).parent), NUMBERS_SPEC
    )
    original_write = table._write

    def write_with_conflict(df, target):
        other_writer.append(dated(1), Load("rival"))
        return original_write(df, target)

    with mock.patch.object(table, "_write", write_with_conflict), pytest.raises(
        ConcurrentWriteError
    ):
        table.append(dated(5), Load("loser"))
    assert collect_sorted_ids(table.read()) == [0]


def test_rewrite_does_not_overwrite_concurrent_append(dated, table):
    def transform_with_conflict(stored_df):
        table.append(dated(1), Load("rival"))
        return stored_df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_conflict)
    assert collect_sorted_ids(table.read()) == [0]


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["id AS line_id", "'' AS file_name"], "raw_line is absent"),
        (["int(id) AS line_id", "'' AS file_name", "'' AS raw_line"], "line_id is int"),
        (
            ["id AS line_id", "'' AS file_name", "'' AS raw_line", "id"],
            "expected absent",
        ),
    ],
)
def test_source_with_mismatched_schema_is_rejected(spark, tmp_path, columns, complaint):
    sources = Sources(spark, tmp_path)
    spark.range(1).selectExpr(*columns).write.parquet(sources.path("ticket_exports"))
    with pytest.raises(SchemaMismatchError, match=complaint):
        sources.read("ticket_exports")


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3
    assert not any(Location(spark, file).exists() for file in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(SkytallyError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_default_settings_preserve_caller_config_and_revert_on_exit(spark, settings):
    settings({"spark.example.chosen": "by the caller"})
    job_defaults = {
        "spark.example.chosen": "by the job",
        "spark.example.open": "by the job",
    }
    with default_settings(spark, job_defaults):
        with default_settings(spark, job_defaults):
            pass
        assert [spark.conf.get(key) for key in job_defaults] == [
            "by the caller",
            "by the job",
        ]
    assert [spark.conf.get(key, None) for key in job_defaults] == [
        "by the caller",
        None,
    ]
