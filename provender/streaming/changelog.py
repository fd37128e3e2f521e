"""Epoch-tagged change logs: the result tables of the streaming jobs.

A streaming aggregation keeps per-key state in Spark's state store and emits
the keys that changed in each micro-batch (update mode). ``foreachBatch``
appends those rows to a Parquet change log, tagged with the batch id
(``_epoch``) and a position within the key (``_pos``). The current table is
the rows of each key's latest epoch.

The log is append-only. If a batch is replayed after a failure, Spark hands
``foreachBatch`` the same rows under the same batch id; the duplicates are
identical in ``(key, _epoch, _pos)`` and the reader drops them, so a restart
never counts a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from provender.sources.tables import is_directory

EPOCH, POS, BUCKET = "_epoch", "_pos", "_bucket"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append(df: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch's rows; ``df`` must already carry ``_pos``."""
    out = df.withColumn(EPOCH, F.lit(epoch).cast("long"))
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    if not is_directory(spark, path):
        return None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def latest(log: DataFrame, keys: list[str], before_epoch: int | None = None) -> DataFrame:
    """Rows of each key's latest epoch (optionally only epochs before ``before_epoch``), replays dropped."""
    if before_epoch is not None:
        log = log.where(F.col(EPOCH) < F.lit(before_epoch))
    newest = log.groupBy(*keys).agg(F.max(EPOCH).alias(EPOCH))
    return log.join(newest, [*keys, EPOCH], "left_semi").dropDuplicates([*keys, EPOCH, POS])


def latest_row(log: DataFrame, key: str) -> DataFrame:
    """As ``latest``, for logs with one row per key and epoch: each key's newest row, found in one pass."""
    rest = [c for c in log.columns if c != key]
    newest = log.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*rest), F.col(EPOCH)).alias("_row"))
    return newest.select(key, "_row.*")


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source yields, then stop.

    Progress lives in ``checkpoint``; a rerun resumes after the last committed batch. State is kept
    on the executors' disks, as the line ids of the whole history don't fit their memory.
    """
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        q = _start(stream, sink, checkpoint, output_mode)
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str):
    return (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
