"""Stream files from an inbox folder into the warehouse with exactly-once semantics.

Spark's checkpoint records which files make up each batch, and the warehouse commits the batch ID atomically
with the batch's data. A batch that is retried after a crash is therefore detected and skipped.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.layout import allow_skew_split
from tillhouse.operators.rows import Schema, to_ddl
from tillhouse.session import is_local
from tillhouse.sources.tables import RAW_SALES_COLUMNS, SHEET_ROW_KEY, read_raw_sales
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

# Late rows are always accepted, so state never expires. RocksDB keeps it off-heap and checkpoints only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_BYTES_PER_CORE = 128 * 1024**2
_MIN_CLUSTER_PARTITIONS = 200
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``transform`` is applied to the input stream, and ``store`` writes each output micro-batch.

    Input rows with the same ``key`` are duplicates.
    """

    name: str
    transform: Callable[[DataFrame], DataFrame]
    store: Callable[[Warehouse, DataFrame], None]
    columns: Schema = field(default_factory=RAW_SALES_COLUMNS.copy)
    key: Sequence[str] = SHEET_ROW_KEY


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key across all batches. Only keys are stored in state.

    Spark's streaming deduplication has no map-side step, so it would send every duplicate of a hot key to
    one task. Duplicates are therefore dropped within each Arrow batch before the shuffle.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "place", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


def deduplicate_sheet_rows(raw_stream: DataFrame) -> DataFrame:
    """Deduplicate the stream on the sheet row key."""
    return deduplicate_stream(raw_stream, SHEET_ROW_KEY)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A streaming query copies them at startup."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


def store_once(
    warehouse: Warehouse, job: StreamJob, batch: DataFrame, batch_id: int
) -> None:
    """Commit a batch's changes atomically with its ID, unless the batch is already committed."""
    marker_key = f"stream/{job.name}"
    last_batch_id = warehouse.mark(marker_key, -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"The checkpoint of {job.name} is at batch {batch_id}, but its tables at {last_batch_id}."
        )
    if batch_id == last_batch_id:
        # The batch must still be evaluated so that the state store is updated.
        batch.write.format("noop").mode("append").save()
        return
    with warehouse.draft() as transaction:
        job.store(transaction, batch)
        transaction.commit(marks={marker_key: batch_id})


def start(
    warehouse: Warehouse, job: StreamJob, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query over the Parquet files in ``inbox``, resuming from the job's checkpoint.

    With a trigger ``interval`` such as '1 minute' the query keeps running; otherwise it stops once it has caught up.
    """
    spark = warehouse.spark
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = _BATCH_BYTES_PER_CORE * cores
    # The state partition count is fixed at the first start, when a cluster may not have all its executors yet.
    num_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    reader = spark.readStream.schema(to_ddl(job.columns)).options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    )
    writer = (
        job.transform(reader.parquet(inbox))
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: store_once(warehouse, job, batch, batch_id)
        )
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job.name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _default_settings(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return writer.start()


def _write_replay_batches(
    history_df: DataFrame, arrival_column: str, num_batches: int, location: str
) -> None:
    """Split rows by arrival time into consecutive batch folders of similar size, using a single write."""
    timestamped_df = history_df.withColumn("delivery", F.unix_seconds(arrival_column))
    boundaries = timestamped_df.approxQuantile(
        "delivery", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    name_format = f"%04d-{uuid.uuid4().hex}"
    if boundaries:
        batch_index = sum(
            (F.col("delivery") > boundary).cast("int") for boundary in boundaries
        )
        timestamped_df.withColumn(
            "delivery", F.format_string(name_format, batch_index)
        ).write.parquet(location, partitionBy="delivery")
    else:
        history_df.write.parquet(f"{location}/delivery={name_format % 0}")


def _process_replay_batches(
    warehouse: Warehouse, job: StreamJob, outbox: str, inbox: str
) -> None:
    for batch_folder in Folder(warehouse.spark, outbox).names():
        Folder(warehouse.spark, f"{outbox}/{batch_folder}").move_into(
            Folder(warehouse.spark, inbox)
        )
        start(warehouse, job, inbox).awaitTermination()


def replay(
    warehouse: Warehouse,
    job: StreamJob,
    history_df: DataFrame,
    arrival_column: str,
    num_batches: int = 3,
) -> None:
    """Replay historical rows through a streaming job in batches ordered by arrival time.

    The query stops after each batch and restarts from its checkpoint, as a scheduled job would. The inbox records
    which rows have been delivered: a later call first finishes any interrupted replay, then delivers the rows
    whose keys are not yet in the inbox, regardless of their arrival timestamps.
    """
    spark = warehouse.spark
    inbox = f"{warehouse.root}/inbox/{job.name}"
    marker_key = f"replay/{job.name}"
    if previous_outbox := warehouse.mark(marker_key):
        _process_replay_batches(
            warehouse, job, f"{warehouse.root}/{previous_outbox}", inbox
        )
        start(warehouse, job, inbox).awaitTermination()
        delivered_df = spark.read.schema(to_ddl(job.columns)).parquet(
            inbox, recursiveFileLookup=True
        )
        delivered_keys_df = allow_skew_split(delivered_df.select(*job.key).distinct())
        history_df = materialize(
            history_df.join(delivered_keys_df, list(job.key), "left_anti")
        )
        if history_df.isEmpty():
            return
    outbox = f"outbox/{job.name}-{uuid.uuid4().hex}"
    _write_replay_batches(
        history_df, arrival_column, num_batches, f"{warehouse.root}/{outbox}"
    )
    warehouse.commit(marks={marker_key: outbox})
    _process_replay_batches(warehouse, job, f"{warehouse.root}/{outbox}", inbox)


def replay_raw_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, job: StreamJob
) -> Warehouse:
    """Replay the raw sales table in ``source_dir`` through ``job`` and return the populated warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(warehouse, job, read_raw_sales(spark, source_dir), "loaded_at")
    return warehouse
