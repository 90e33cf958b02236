"""Run Python functions on the executors over size-limited Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from functools import partial
from importlib.util import find_spec
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skytally.sources.scratch import scratch_folder

# Intermediate arrays use roughly 20 times the memory of the input text.
BATCH_TEXT_BYTES = 2 << 20

# Spark defaults to 64 MB per batch, and both the JVM and Python buffer several batches.
_TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchStream = Iterator[pa.RecordBatch]
Tool = TypeVar("Tool")

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_worker_cache: dict[str, object] = {}


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not _executors_can_import(spark, package.name):
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        # Write the archive outside any scratch scope, since executors that start later need it too.
        archive_path = (
            Context().run(scratch_folder, spark) / f"{package.name}-modules.zip"
        )
        archive_path.write_bytes(archive.getvalue())
        context.addPyFile(archive_path.uri())
    _contexts_with_library.add(context)


def map_partitions(
    df: DataFrame, work: Callable[[BatchStream], BatchStream], schema: str
) -> DataFrame:
    """Ship this package and apply `mapInArrow`, lowering the Arrow batch size unless configured."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(_TRANSFER_BYTES_SETTING, BATCH_TEXT_BYTES)
    return df.mapInArrow(work, schema)


def map_texts(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `work` to Arrow batches split by the byte size of their `text` column."""
    return map_partitions(df, partial(_process_text_batches, work), schema)


def get_or_build_cached(definition: str, build: Callable[[str], Tool]) -> Tool:
    """Return `build(definition)`, cached until the worker builds another or runs `map_texts`."""
    if definition not in _worker_cache:
        _release_worker_memory()
        _worker_cache[definition] = build(definition)
        # Memory freed by earlier tasks and the build would otherwise still count towards worker RSS.
        pa.system_memory_pool().release_unused()
    return _worker_cache[definition]


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> BatchStream:
    """Split batches on row boundaries, exceeding `BATCH_TEXT_BYTES` by at most one text each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_TEXT_BYTES, return_index=True
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def _process_text_batches(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], batches: BatchStream
) -> BatchStream:
    _release_worker_memory()
    return map(work, split_text_batches(batches))


def _release_worker_memory() -> None:
    _worker_cache.clear()
    # Share the system allocator so NumPy and Arrow can reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())


def _executors_can_import(spark: SparkSession, name: str) -> bool:
    probe_df = spark.range(1, numPartitions=1)
    result = probe_df.mapInArrow(
        lambda batches: (b for b in batches if find_spec(name)), "id long"
    )
    return bool(result.collect())
