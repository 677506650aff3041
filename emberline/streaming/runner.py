"""Running streaming aggregations into durable, exactly-once tables.

Each micro-batch gives rows with the new value of some keys. ``start_changelog`` writes
them under a folder named by the batch id, as a new write-once attempt; if a batch is
replayed after a failure, its first finished attempt is the one read, so a restart never
duplicates or loses a batch and nothing is ever overwritten.

The current value of a key is its newest row (``latest_state``): that of the latest batch,
or by columns of its own such as an event time. So that neither readers nor the log's
upkeep go through all past batches, the newest rows are gathered in a snapshot whenever the
batches since the last one have grown as large as that snapshot. Each row is then rewritten
a few times at most, and readers need one snapshot and the batches after it. Earlier
folders stay; they may be deleted by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.session import _join, commit_parquet, committed, list_folders, path_exists, stored_bytes

BATCH_COL = "batch"
SNAPSHOT = "upto"
#: Batches after a snapshot before another one is considered.
SNAPSHOT_BATCHES = 8


def newest_rows(rows: DataFrame, keys: Sequence[str], newest: Sequence[str] = (BATCH_COL,)) -> DataFrame:
    """One row per key: the one with the greatest values of the columns ``newest``."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*newest)).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) if c in values else F.col(c) for c in rows.columns])


def _ids(names: list[str], kind: str) -> list[int]:
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{kind}="))


def _live_parts(spark: SparkSession, sink_dir: str) -> tuple[int, str | None, dict[int, str]]:
    """The last snapshot's batch id (-1: none) and path, and the finished batches after it."""
    names = list_folders(spark, sink_dir)
    upto, snapshot = -1, None
    for i in reversed(_ids(names, SNAPSHOT)):
        if snapshot := committed(spark, _join(sink_dir, f"{SNAPSHOT}={i}")):
            upto = i
            break
    later = {i: committed(spark, _join(sink_dir, f"{BATCH_COL}={i}")) for i in _ids(names, BATCH_COL) if i > upto}
    return upto, snapshot, {i: path for i, path in later.items() if path}


def _take_snapshot(spark: SparkSession, sink_dir: str, keys: Sequence[str], newest: Sequence[str]) -> None:
    """Gathers the newest rows, if the batches since the last snapshot are worth it."""
    _, snapshot, later = _live_parts(spark, sink_dir)
    if len(later) < SNAPSHOT_BATCHES:
        return
    if snapshot and sum(stored_bytes(spark, p) for p in later.values()) < stored_bytes(spark, snapshot):
        return
    log = spark.read.parquet(*([snapshot] if snapshot else []), *later.values())
    commit_parquet(newest_rows(log, keys, newest), _join(sink_dir, f"{SNAPSHOT}={max(later)}"))


def start_changelog(
    stream: DataFrame,
    keys: Sequence[str],
    sink_dir: str,
    checkpoint_dir: str,
    newest: Sequence[str] = (BATCH_COL,),
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts ``stream`` in update mode, writing each micro-batch to ``sink_dir/batch=<id>``.

    Rows are newer by the columns ``newest``; with columns of the stream itself, a batch
    may hold several rows of a key, and only the newest is written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        if tuple(newest) != (BATCH_COL,):
            rows = newest_rows(rows, keys, newest)
        commit_parquet(rows, _join(sink_dir, f"{BATCH_COL}={batch_id}"))
        _take_snapshot(batch.sparkSession, sink_dir, keys, newest)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_state(spark: SparkSession, sink_dir: str, keys: Sequence[str], newest: Sequence[str] = (BATCH_COL,)) -> DataFrame:
    """Current value of every key, from the last snapshot and the batches after it."""
    _, snapshot, later = _live_parts(spark, sink_dir)
    log = spark.read.parquet(*([snapshot] if snapshot else []), *later.values())
    return newest_rows(log, keys, newest).drop(BATCH_COL)


def run_changelog_to_end(
    stream: DataFrame, keys: Sequence[str], sink_dir: str, checkpoint_dir: str, newest: Sequence[str] = (BATCH_COL,)
) -> DataFrame:
    """Consumes everything available, then returns the latest value per key."""
    start_changelog(stream, keys, sink_dir, checkpoint_dir, newest).awaitTermination()
    spark = stream.sparkSession
    _, snapshot, later = _live_parts(spark, sink_dir)
    return latest_state(spark, sink_dir, keys, newest) if snapshot or later else _empty_like(stream)


def start_append(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends ``stream`` to a Parquet table whose commit log makes each batch land once."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_dir)


def appended(stream: DataFrame, table_dir: str) -> DataFrame:
    """The table that ``start_append`` wrote from ``stream``; empty if nothing has arrived yet."""
    spark = stream.sparkSession
    if not path_exists(spark, table_dir):
        return _empty_like(stream)
    return spark.read.schema(stream.schema).parquet(table_dir)


def _empty_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)
