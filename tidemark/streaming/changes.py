"""Structured Streaming jobs over a change-log feed.

The feed is a folder of Parquet files with the envelope schema (new files
arrive over time).  Every query keeps its progress in a checkpoint folder,
so a restart resumes where the previous run stopped.  Sinks are written
with ``foreachBatch`` and are idempotent: a micro-batch that is replayed
after a failure stores nothing twice.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidemark.functions.changelog import (
    ENVELOPE_SCHEMA,
    EVENT_KEY,
    LOG_POSITION,
    RECORD_KEY,
    valid_changes,
)
from tidemark.plans import changelog_tables as CT
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.settings import TableSettings

WINDOW = "5 minutes"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_change_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream, read with the fixed envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(
    df: DataFrame, fn, checkpoint: str, name: str, available_now: bool = True, output_mode: str = "append"
) -> StreamingQuery:
    """Start ``fn`` as a foreachBatch sink: until the feed is drained, or
    every 30 seconds."""
    w = df.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_on_disk_state(df: DataFrame, fn, checkpoint: str, name: str, available_now: bool, output_mode: str):
    """Start a stateful query on the RocksDB state store.

    The provider and the format of a join's state are recorded in the
    checkpoint when the query first starts, so the session settings are only
    needed while starting it and are restored afterwards.
    """
    spark = df.sparkSession
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        # Commit only the changes of each batch instead of a full snapshot.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Keep both sides of a join in one store per partition instead of four.
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return _start(df, fn, checkpoint, name, available_now, output_mode)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Change tables ---------------------------------------------------------------


def ingest_change_stream(
    feed: DataFrame, settings: Sequence[TableSettings], warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the per-table change tables current from the feed.

    Each micro-batch is ingested like a batch: invalid rows quarantined,
    schema changes kept, and each event stored once; events already stored
    (from any earlier batch, however long ago) are skipped, so neither a
    replayed batch nor a late copy adds a row, and late rows are never
    dropped.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        CT.ingest_change_events(df, settings, warehouse)

    return _start(feed, batch, checkpoint, "ingest_change_stream", available_now)


# Windowed counts -------------------------------------------------------------

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def change_count_stream(feed: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct change events per source table in five-minute windows of
    commit time, kept current in ``table`` as rows arrive.

    Repeat deliveries are removed with streaming de-duplication on the event
    key, and the window counts are a streaming aggregate in update mode;
    neither has a watermark, so no row is ever dropped as late (both states
    live in the checkpoint and grow with distinct events and windows).  Each
    batch's updated windows replace their previous counts in ``table``.
    """
    valid = valid_changes(feed, require_commit_time=True)
    events = valid.select(*EVENT_KEY, "source_ts_ms").dropDuplicates(EVENT_KEY)
    counts = events.groupBy("source_table", F.window("source_ts_ms", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("events")
    ).select("source_table", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    spark = feed.sparkSession
    warehouse.create_if_absent(table, spark.createDataFrame([], COUNTS_SCHEMA))

    def batch(df: DataFrame, batch_id: int) -> None:
        keys = ["source_table", "window_start"]
        updated = df.select(*[f.name for f in COUNTS_SCHEMA.fields])
        kept = warehouse.read(table).join(updated.select(*keys), keys, "left_anti")
        warehouse.replace(table, kept.unionByName(updated))

    # The de-duplication state grows with distinct events, so it lives in the
    # disk-backed RocksDB store rather than executor heap.
    return start_on_disk_state(counts, batch, checkpoint, "change_count_stream", available_now, "update")


# Latest state ----------------------------------------------------------------

BATCH = "batch_id"
COMPACTED = -1
STATE_COLUMNS = [*RECORD_KEY, *LOG_POSITION, "last_op", "source_ts_ms", "after"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("last_op", T.StringType()),
        T.StructField("source_ts_ms", T.TimestampType()),
        T.StructField("after", T.StringType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def _winners(df: DataFrame) -> DataFrame:
    """The latest change per record in log order (a map-side-combined max)."""
    last = F.max(F.struct(*[F.col(c) for c in LOG_POSITION], F.col("last_op"), F.col("source_ts_ms"), F.col("after")))
    return df.groupBy(*RECORD_KEY).agg(last.alias("_w")).select(
        *RECORD_KEY, *[F.col("_w." + c).alias(c) for c in STATE_COLUMNS[2:]]
    )


def latest_state_stream(
    feed: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    compact_every: int = 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest change (in log order) of every record as rows arrive.

    The state table is log-structured: each micro-batch writes the winners
    of its own rows into its own ``batch_id`` partition (overwriting that
    partition, so a replayed batch changes nothing), which costs the size of
    the batch, not of the table.  Every ``compact_every`` batches the table
    is folded into one partition of winners.  Deletes are kept, so an
    earlier change arriving late never brings a deleted record back;
    ``current_state`` resolves the winners and drops deletes.
    """
    spark = feed.sparkSession
    warehouse.create_if_absent(table, spark.createDataFrame([], STATE_SCHEMA), [BATCH])

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = valid_changes(df).select(*RECORD_KEY, *LOG_POSITION, F.col("op").alias("last_op"), "source_ts_ms", "after")
        warehouse.overwrite_partitions(table, _winners(rows).withColumn(BATCH, F.lit(batch_id).cast("long")))
        if compact_every and (batch_id + 1) % compact_every == 0:
            folded = _winners(warehouse.read(table)).withColumn(BATCH, F.lit(COMPACTED).cast("long"))
            warehouse.replace(table, folded.checkpoint(), [BATCH])

    return _start(feed, batch, checkpoint, "latest_state_stream", available_now)


def current_state(warehouse: Warehouse, table: str) -> DataFrame:
    """Records whose latest change is not a delete."""
    return _winners(warehouse.read(table)).where(F.col("last_op") != "d").select(
        *RECORD_KEY, "last_op", "source_ts_ms", "after"
    )


# Hot records ----------------------------------------------------------------

SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField("slot", T.IntegerType()),
    ]
)
#: Bucket of the rows that hold a source table's exact number of events.
TOTAL = -1


def _last_sketch(rows: DataFrame) -> DataFrame:
    """The rows of the newest batch among ``rows`` (one number reaches the driver)."""
    last = rows.agg(F.max(BATCH)).first()[0]
    return rows.where(F.col(BATCH) == F.lit(last)).select("source_table", "bucket", "id", "count")


def hot_key_stream(
    feed: DataFrame,
    warehouse: Warehouse,
    sketch: str,
    checkpoint: str,
    counters: int = 1000,
    buckets: int = 128,
    available_now: bool = True,
) -> StreamingQuery:
    """Approximate per-record event counts with bounded memory.

    Records are spread over ``buckets`` hash buckets per table, and each
    bucket keeps at most ``counters`` Misra-Gries counters (a mergeable
    summary): a batch's exact counts are added and every counter is then
    lowered by the (counters+1)-th largest, so an estimate never exceeds the
    true count and falls short by at most the bucket's events / counters.
    Exact per-table totals are kept in the same table.

    Repeat deliveries are removed however far apart they arrive: the keys of
    all events seen lie in the checkpoint's on-disk state, not in memory.

    The table has two slots.  A batch reads the slot of the batch before it
    and overwrites the other one, so a replayed batch counts nothing twice.
    """
    spark = feed.sparkSession
    warehouse.create_if_absent(sketch, spark.createDataFrame([], SKETCH_SCHEMA), ["slot"])
    events = valid_changes(feed).select(*EVENT_KEY).dropDuplicates(EVENT_KEY).select("source_table", "id")

    def batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("source_table", "id").agg(F.count(F.lit(1)).alias("count"))
        known = counts.select("source_table", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"), "id", "count")
        totals = df.groupBy("source_table").agg(F.count(F.lit(1)).alias("count")).select(
            "source_table", F.lit(TOTAL).alias("bucket"), F.lit(None).cast("long").alias("id"), "count"
        )
        before = _last_sketch(warehouse.read(sketch).where((F.col(BATCH) < batch_id) & (F.col("slot") != batch_id % 2)))
        merged = before.unionByName(known).unionByName(totals).groupBy("source_table", "bucket", "id").agg(
            F.sum("count").alias("count")
        )
        w = Window.partitionBy("source_table", "bucket").orderBy(F.col("count").desc(), F.col("id"))
        ranked = merged.withColumn("_r", F.row_number().over(w))
        cut = F.max(F.when(F.col("_r") == counters + 1, F.col("count"))).over(Window.partitionBy("source_table", "bucket"))
        kept = ranked.withColumn("count", F.col("count") - F.coalesce(cut, F.lit(0))).where(
            (F.col("_r") <= counters) & (F.col("count") > 0)
        )
        stamped = kept.withColumns({BATCH: F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
        warehouse.overwrite_partitions(sketch, stamped.select(*[f.name for f in SKETCH_SCHEMA.fields]))

    return start_on_disk_state(events, batch, checkpoint, "hot_key_stream", available_now, "append")


def hot_keys(warehouse: Warehouse, sketch: str, share: float = 0.009) -> DataFrame:
    """Records whose estimated events exceed ``share`` of their table's."""
    last = _last_sketch(warehouse.read(sketch))
    totals = last.where(F.col("bucket") == TOTAL).select("source_table", F.col("count").alias("events"))
    est = last.where(F.col("bucket") != TOTAL).join(totals, "source_table")
    return est.where(F.col("count") > F.col("events") * share).select(
        "source_table", "id", F.col("count").alias("est_events")
    )


# Watermarked counts with late-row report ------------------------------------

#: Name under which each batch reports how many rows it has read.
ARRIVED = "arrived"


def late_drop_count_stream(
    feed: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, delay: str = "10 minutes", available_now: bool = True
) -> StreamingQuery:
    """Five-minute change counts per table on arrival time, closed at a
    watermark ``delay`` behind the latest arrival.  Rows arriving for an
    already closed window are dropped by Spark; ``late_rows`` counts them.

    Each batch overwrites its own ``batch_id`` partition, so a replayed batch
    adds no window twice; ``closed_windows`` reads the table."""
    spark = feed.sparkSession
    schema = T.StructType([*COUNTS_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    warehouse.create_if_absent(table, spark.createDataFrame([], schema), [BATCH])
    rows = valid_changes(feed).observe(ARRIVED, F.count(F.lit(1)).alias("rows")).withWatermark("ts_ms", delay)
    counts = rows.groupBy("source_table", F.window("ts_ms", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("events")
    ).select("source_table", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_partitions(table, df.withColumn(BATCH, F.lit(batch_id).cast("long")))

    return _start(counts, batch, checkpoint, "late_drop_count_stream", available_now, output_mode="append")


def closed_windows(warehouse: Warehouse, table: str) -> DataFrame:
    """Counts of the windows that the watermark has closed."""
    return warehouse.read(table).drop(BATCH)


class ArrivedRows(StreamingQueryListener):
    """Counts the rows that ``late_drop_count_stream`` reads, over all batches.

    Add it to ``spark.streams`` before the query starts.  A query's own list of
    progress reports only goes back a limited number of batches.
    """

    def __init__(self) -> None:
        self._rows: dict[tuple[str, int], int] = {}
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if ARRIVED in p.observedMetrics:
            with self._news:
                # A batch that is run again after a restart replaces its first count.
                self._rows[str(p.id), p.batchId] = p.observedMetrics[ARRIVED]["rows"]

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def total(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Rows that an ended query has read, in runs before a restart, too."""
        with self._news:
            # Reports come in order, so the end is the last one.
            if not self._news.wait_for(lambda: str(query.runId) in self._ended, timeout):
                raise TimeoutError("the query's last progress report hasn't arrived")
            return sum(n for (name, _), n in self._rows.items() if name == str(query.id))


def late_rows(arrived: int, warehouse: Warehouse, table: str, checkpoint: str) -> int:
    """Rows dropped as too late: those that arrived, less those counted in closed and in still open windows.

    Spark's own number of dropped rows counts many late rows of one window as one.
    """
    closed = closed_windows(warehouse, table).agg(F.sum("events")).first()[0] or 0
    state = warehouse.spark.read.format("statestore").load(checkpoint)
    return arrived - closed - (state.agg(F.sum("value.count")).first()[0] or 0)
