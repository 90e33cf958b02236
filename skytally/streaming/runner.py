"""Run streaming queries with exactly-once semantics.

On restart, Spark replays an unfinished batch with the same batch ID. That ID identifies the load,
and table writes are idempotent per load. Checkpoints are stored inside the warehouse, so they are
retained or deleted together with the tables they describe.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.errors import SkytallyError
from skytally.session import default_settings, is_local
from skytally.sources.scratch import scratch_scope
from skytally.sources.tables import Load, Table
from skytally.warehouse.layout import Warehouse

BATCH = "batch"

# Without a watermark, state grows with every new key, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamSpec(NamedTuple):
    """A streaming DataFrame with its checkpoint name, batch handler and output mode."""

    stream: DataFrame
    name: str
    handle: Callable[[DataFrame, Load], None]
    output_mode: str = "append"


def run_streams(
    warehouse: Warehouse, specs: Iterable[StreamSpec], every_seconds: int | None = None
) -> None:
    """Run streams concurrently until they catch up or, if `every_seconds` is set, until stopped.

    Batches run one at a time because a table supports only a single writer. All streams stop if
    one fails or if a long-running stream is stopped.

    Without `every_seconds`, batches are scheduled round-robin in `specs` order. List parent
    streams first, so that a child batch never runs ahead of the corresponding parent batch.
    """
    batch_condition = threading.Condition()
    shutdown_event = threading.Event()
    queries: dict[str, StreamingQuery] = {}
    batch_counts: Counter[str] = Counter()
    long_running = every_seconds is not None
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if long_running
        else {"availableNow": True}
    )

    def start_query(spec: StreamSpec) -> StreamingQuery:
        upstream = dict(queries)

        def is_upstream_pending() -> bool:
            pending = (
                name
                for name in upstream
                if batch_counts[name] <= batch_counts[spec.name]
            )
            return any(upstream[name].isActive for name in pending)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_condition, scratch_scope():
                while (
                    not long_running
                    and not shutdown_event.is_set()
                    and is_upstream_pending()
                ):
                    # Poll, because a terminating query does not notify waiting threads.
                    batch_condition.wait(timeout=0.2)
                if shutdown_event.is_set():
                    raise SkytallyError(
                        "the job ended while this batch waited for its turn"
                    )
                spec.handle(batch_df, Load(f"stream/{spec.name}", batch_id))
                batch_counts[spec.name] += 1
                batch_condition.notify_all()

        checkpoint = warehouse.location / "checkpoints" / spec.name
        writer = spec.stream.writeStream.outputMode(spec.output_mode).trigger(**trigger)
        query = writer.foreachBatch(process_batch).start(
            checkpointLocation=checkpoint.path
        )
        exit_stack.callback(query.stop)
        queries[spec.name] = query
        return query

    def shutdown() -> None:
        # A stopped query's batch may still be running in Python; take the lock to wait for it.
        with batch_condition:
            shutdown_event.set()

    with ExitStack() as exit_stack:
        exit_stack.callback(shutdown)
        active_queries = [start_query(spec) for spec in specs]
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(1):
                active_queries.append(query)
            elif long_running:
                break


def drain(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handler: Callable[[DataFrame, Load], None],
    output_mode: str = "append",
) -> None:
    """Process all available batches of a stream with `handler`, then stop."""
    run_streams(
        warehouse, [StreamSpec(stream_df, checkpoint_name, handler, output_mode)]
    )


def drain_updates(aggregated_df: DataFrame, warehouse: Warehouse, table: Table) -> None:
    """Append a stateful aggregation's updated rows to `table`, tagged with their batch ID."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        if table.has(load):
            # The rows are already written, but the batch must still run to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(
                batch_df.withColumn(BATCH, F.lit(load.batch).cast("long")), load
            )

    spark = warehouse.spark
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and each of the default 200 has its own store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        drain(aggregated_df, warehouse, table.spec.name, write_batch, "update")
