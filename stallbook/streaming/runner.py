"""Write a stream to a warehouse with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stallbook.operators.merges import MAX_FOLDERS, compact_fragmented_partitions
from stallbook.session import stream_settings
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.warehouse import PartitionSpec, WarehouseTransaction, Warehouse

# Maps the name of each table a job maintains to its schema and partition spec.
TableSpecs = dict[str, tuple[StructType | str, PartitionSpec | None]]


def reset_checkpoint(tables: WarehouseTransaction, job: str) -> None:
    """Assign `job` a new checkpoint location so its next run reads the stream from the beginning."""
    tables.record_progress(
        job, {"checkpoint": f"_streams/{job}/{uuid.uuid4().hex}", "last_batch": None}
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    table_specs: TableSpecs,
    apply_batch: Callable[[WarehouseTransaction, DataFrame], None],
    every: str | None = None,
) -> None:
    """Call `apply_batch` on each new micro-batch of `stream` and commit its writes.

    Without `every`, return once all currently available input has been processed. With a trigger interval such as
    '5 minutes', poll for new input until the query is stopped. Partitioned tables in `table_specs` are compacted
    as needed after each batch.

    Spark replays a batch if the query stopped before checkpointing it. The batch ID is committed atomically with
    the tables, so an already committed batch is detected and skipped.
    """
    with warehouse.change() as tables:
        for name, (schema, partition_spec) in table_specs.items():
            if name not in tables:
                tables.create(name, schema, partition_spec)
        if tables.progress(job) is None:
            reset_checkpoint(tables, job)
        initial_progress = tables.progress(job)
    checkpoint = f"{warehouse.root}/{initial_progress['checkpoint']}"
    if initial_progress["last_batch"] is not None and not warehouse.storage.exists(
        checkpoint
    ):
        raise RuntimeError(
            f"The checkpoint of {job} is missing from {checkpoint}, so its place in the input is lost."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.change() as tables:
            progress = tables.progress(job)
            if (
                progress["last_batch"] is not None
                and batch_id <= progress["last_batch"]
            ):
                # Consume the replayed batch so the query's state store is still updated.
                batch.write.format("noop").mode("append").save()
                return
            apply_batch(tables, batch)
            for name in filter(tables.layout, table_specs):
                compact_fragmented_partitions(tables, name, MAX_FOLDERS)
            tables.record_progress(job, {**progress, "last_batch": batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with stream_settings(stream.sparkSession):
        query = writer.option("checkpointLocation", checkpoint).start()
    query.awaitTermination()
