"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skytally.errors import SkytallyError
from skytally.session import is_local
from skytally.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Location]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to the temp folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise SkytallyError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> Location:
    """Create a folder on shared storage, deleted when its scope or the application exits."""
    folder = Location(spark, get_shared_folder(spark)) / f"skytally-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit, so they do not accumulate in long jobs."""
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove_temporary_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives the planner accurate size statistics, so downstream
    joins broadcast the result only if it is actually small.
    """
    path = (scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
