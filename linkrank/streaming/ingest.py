"""Continuous ingest of dump lines: well-formed links to the edge table, the rest to quarantine.

Each micro-batch is tagged once (cached), then written to
``edges/batch_id=N`` and ``quarantine/batch_id=N``; a folder already committed
by an earlier attempt of the same batch is left alone, so replays after a
restart neither lose nor duplicate rows.  Progress is the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.links import well_formed_links
from linkrank.operators.quality import malformed_reason
from linkrank.sources.sinks import write_table_once
from linkrank.sources.tables import LINK_LINES_SCHEMA


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINK_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_ingest(
    lines: DataFrame, edges_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("line_id", "dump_file", "line", malformed_reason("line").alias("reason")).persist()
        links = well_formed_links(tagged.where(F.col("reason").isNull()).select("line_id", "dump_file", "line"))
        write_table_once(
            links.select("line_id", "edition", "source", "predicate", "target"), f"{edges_path}/batch_id={batch_id}"
        )
        write_table_once(
            tagged.where(F.col("reason").isNotNull()).select("line_id", "dump_file", "line", "reason"),
            f"{quarantine_path}/batch_id={batch_id}",
        )
        tagged.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """All committed batches of an ingest output, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
