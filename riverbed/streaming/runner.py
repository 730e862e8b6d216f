"""Starting and finishing Structured Streaming queries.

Jobs take a ``trigger`` argument: a processing-time interval such as
``"10 seconds"`` for a long-running service, or ``"available"`` to process
everything present now (in as many batches as the source's rate limit asks
for) and stop - the form used for backfills and tests.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riverbed.session import on_local_files

AVAILABLE_NOW = "available"
SERVICE_TRIGGER = "10 seconds"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
#: Its place in Spark 4.1. It writes to a disk without starting a process for each file.
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
#: Tasks that look up the files of a batch. Spark's own value means a task for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_LISTING_TASKS, FEW_LISTING_TASKS = "10000", "32"
#: Hadoop's usual file system for disks starts two processes for each file it writes, this one none.
PLAIN_FILES = {"fs.file.impl.disable.cache": "true", "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def plain_files(spark: SparkSession) -> dict[str, str]:
    """Settings for writing many small files to a disk cheaply; none if the session chose a file system for disks.

    Files then have no ``.crc`` file beside them. Parquet and the checkpoints of streams hold checksums of their own.
    """
    chosen = spark.conf.get("fs.file.impl", None) or spark.sparkContext.getConf().get("spark.hadoop.fs.file.impl", None)
    return PLAIN_FILES if on_local_files(spark) and not chosen else {}


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Settings for a query started inside; the session's own come back afterwards.

    State is kept in RocksDB (off-heap, spilling to local disk) unless the
    session chose a store, and a batch saves only its changes. ``partitions``
    is the number of state partitions, the session's shuffle partitions if not
    given. Both are fixed by a query's first start: a restart takes them from
    its checkpoint.

    Where checkpoints are files on a disk, local or mounted by all machines, a
    stream's many small files are written in a cheaper way. And the files of a batch are looked up
    by a few tasks instead of one for each file. The checkpoint file manager and the number of these tasks stay set,
    for a stream's source may read them only after the start.
    """
    if on_local_files(spark) and spark.version.startswith("4.1.") and spark.conf.get(FILE_MANAGER, None) is None:
        spark.conf.set(FILE_MANAGER, LOCAL_FILE_MANAGER)
    if spark.conf.get(LISTING_TASKS, DEFAULT_LISTING_TASKS) == DEFAULT_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, FEW_LISTING_TASKS)
    wanted = dict(plain_files(spark))
    if spark.conf.get(STATE_STORE, DEFAULT_STORE) == DEFAULT_STORE:
        wanted[STATE_STORE] = ROCKSDB_STORE
    if spark.conf.get(ROCKSDB_CHANGELOG, "false") == "false":
        wanted[ROCKSDB_CHANGELOG] = "true"
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in reversed(before.items()):
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def finish(*queries: StreamingQuery) -> None:
    """Wait for finite queries and re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
