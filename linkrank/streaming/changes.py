"""Structured Streaming jobs over the link change feed.

The feed is read as a stream of Parquet files.  Delivery is at least once and
may be late by any time; no event is dropped for it.  Counts remember the ids
of counted events.  Link tables need no memory: the newest event of a link wins
however often and in whatever order events come.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes batch N into
``<path>/batch_id=N`` only if that folder was not committed before, so a batch
replayed after a restart is neither lost nor doubled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.changes import apply_link_changes, normalized_op, utc_hour
from linkrank.session import shuffle_partitions
from linkrank.sources.sinks import write_table_once
from linkrank.sources.tables import LINK_CHANGES_SCHEMA


def read_change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINK_CHANGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Events that name both ends of a link, with op as ``add`` or ``remove``."""
    return changes.where(
        normalized_op().isin("add", "remove") & F.col("source").isNotNull() & F.col("target").isNotNull()
    ).withColumn("op", normalized_op())


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table_once(batch, f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hourly counts, late events still counted -------------------------------------------


def start_hourly_counts(
    changes: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep (hour, op, events) current; every batch writes the complete, small count table.

    There is no watermark, so an event arriving days late still updates its own
    hour.  The state holds one row per (hour, op) and the ids of counted events.
    """
    counts = valid_changes(changes).dropDuplicates(["change_id"]).groupBy(utc_hour("changed_at").alias("hour"), "op").agg(
        F.count(F.lit(1)).alias("events")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_batch(output))
    return _run(writer, checkpoint, available_now)


def read_latest_batch(spark: SparkSession, output: str) -> DataFrame:
    """The table written by the last committed batch."""
    logged = spark.read.parquet(output)
    last = logged.agg(F.max("batch_id")).scalar()
    return logged.where(F.col("batch_id") == last).drop("batch_id")


# Hourly counts that close ------------------------------------------------------------


def start_closed_hourly_counts(
    changes: DataFrame, output: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """(hour, op, events) per hour of change time, emitted once the hour closes.

    An hour closes when the watermark (latest change time seen minus
    ``lateness``) passes its end; events for a closed hour are dropped.  Rows
    are appended to a Parquet file sink, exactly once.
    """
    events = (
        valid_changes(changes)
        .withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["change_id"])
    )
    counts = events.groupBy(F.window("changed_at", "1 hour").alias("w"), "op").agg(F.count(F.lit(1)).alias("events"))
    out = counts.select(F.col("w.start").alias("hour"), "op", "events")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(writer, checkpoint, available_now)


# Link and in-degree tables, updated per batch ---------------------------------------

_EVENT = "struct<changed_at: timestamp, change_id: bigint, op: string>"
_LINK_VERSION = f"source string, target string, base_copies bigint, event {_EVENT}, moved bigint"
_DEGREE_VERSION = "page string, in_degree bigint"
_KEYS = ["link_key", "back_key"]


def _link_keys() -> list[Column]:
    """128 bits that stand for a link: hashes of its ends in either order."""
    return [F.xxhash64(*ends).alias(key) for key, ends in zip(_KEYS, (("source", "target"), ("target", "source")))]


def _versions(batch_id: int) -> list[int]:
    """The versions that together hold all batches up to ``batch_id``, newest first.

    Version v holds the batches from v & (v + 1) to v, so a reader needs no more
    versions than ``batch_id`` has binary digits, and every batch is written
    again no more often than that.
    """
    found = []
    while batch_id >= 0:
        found.append(batch_id)
        batch_id = (batch_id & (batch_id + 1)) - 1
    return found


def _read_versions(spark: SparkSession, table: str, schema: str, versions: list[int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/batch_id={v}" for v in versions))


def _latest_versions(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all versions that hold the batches committed so far."""
    last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    return _read_versions(spark, table, schema, _versions(-1 if last is None else last))


def _copies(event: str):
    """Copies of a link after its newest event, none if there was no event."""
    base = F.col("base_copies")
    return F.when(F.col(event).isNull(), base).when(F.col(event)["op"] == "remove", 0).otherwise(F.greatest(base, F.lit(1)))


def start_link_merge(
    changes: DataFrame, base_pairs: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the link table and the in-degree table current with every batch of ``changes``.

    ``base_pairs`` is (source, target, copies) of the dump, the state before the
    first change.  It is written once; a batch adds only the links and degrees
    that it changes, merged with those of some batches before it.  The dump's
    copies are laid out by link when the stream starts, so a batch looks up its
    own without moving the others.  Two hashes stand for a link there, which
    take a fraction of the space of its names.
    """
    output = output.rstrip("/")
    links, degrees = f"{output}/links", f"{output}/in_degree"
    write_table_once(base_pairs.select("source", "target", F.col("copies").cast("bigint").alias("copies")), f"{output}/base_links")
    base = changes.sparkSession.read.parquet(f"{output}/base_links")
    entering = base.groupBy(F.col("target").alias("page")).agg(F.sum("copies").alias("in_degree"))
    write_table_once(entering, f"{output}/base_in_degree")
    base = base.select(*_link_keys(), F.col("copies").alias("base_copies")).repartition(shuffle_partitions(base.sparkSession), *_KEYS)
    base = base.sortWithinPartitions(*_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    base.count()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = F.struct("changed_at", "change_id", "op").cast(_EVENT)
        events = valid_changes(batch).groupBy("source", "target").agg(F.max(newest).alias("event"))
        touched = events.select("*", *_link_keys()).hint("merge").join(base, _KEYS, "left").select(
            "source", "target", F.coalesce("base_copies", F.lit(0)).alias("base_copies"), "event"
        )
        merged_from = batch_id & (batch_id + 1)
        earlier = _versions(batch_id - 1)
        rows = touched.withColumn("new", F.lit(True)).withColumn("held", F.lit(True))
        for held in (True, False):
            known = _read_versions(spark, links, _LINK_VERSION, [v for v in earlier if (v >= merged_from) == held])
            rows = rows.union(known.drop("moved").withColumn("new", F.lit(False)).withColumn("held", F.lit(held)))
        merged = (
            rows.groupBy("source", "target")
            .agg(
                F.max("base_copies").alias("base_copies"),
                F.max("event").alias("event"),
                F.max(F.when(~F.col("new"), F.col("event"))).alias("before"),
                F.max("new").alias("new"),
                F.max("held").alias("held"),
            )
            .where("held")
            .withColumn("moved", F.when(F.col("new"), _copies("event") - _copies("before")).otherwise(0).cast("bigint"))
        )
        write_table_once(merged.select("source", "target", "base_copies", "event", "moved"), f"{links}/batch_id={batch_id}")
        moved = _read_versions(spark, links, _LINK_VERSION, [batch_id]).where("moved <> 0")
        moves = moved.select(F.col("target").alias("page"), F.col("moved").alias("in_degree")).union(
            _read_versions(spark, degrees, _DEGREE_VERSION, [v for v in earlier if v >= merged_from])
        )
        write_table_once(moves.groupBy("page").agg(F.sum("in_degree").alias("in_degree")), f"{degrees}/batch_id={batch_id}")

    return _run(changes.writeStream.outputMode("append").foreachBatch(upsert), checkpoint, available_now)


def read_current_links(spark: SparkSession, output: str) -> DataFrame:
    """(source, target, copies) of every link present after the last batch."""
    output = output.rstrip("/")
    events = _latest_versions(spark, f"{output}/links", _LINK_VERSION).groupBy("source", "target").agg(F.max("event").alias("event"))
    return apply_link_changes(spark.read.parquet(f"{output}/base_links"), events.select("source", "target", "event.op"))


def read_in_degree(spark: SparkSession, output: str) -> DataFrame:
    """(page, in_degree) after the last batch, for pages with in-links."""
    output = output.rstrip("/")
    counts = spark.read.parquet(f"{output}/base_in_degree").union(_latest_versions(spark, f"{output}/in_degree", _DEGREE_VERSION))
    return counts.groupBy("page").agg(F.sum("in_degree").alias("in_degree")).where("in_degree > 0")
