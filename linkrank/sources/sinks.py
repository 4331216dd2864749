"""Sinks: the rank table as a columnar table, the run report as a text file.

Writers never overwrite: an existing target folder is refused.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.reports import report_text
from linkrank.operators.ranking import argmax_page


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder; an existing folder is refused."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its job commit left ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_table_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` unless an earlier run already committed it there.

    The table is written to a hidden folder beside ``path``, which takes the
    name ``path`` only once it is complete.  A run stopped at any point leaves
    no part of a table at ``path``, so a rerun neither loses nor doubles rows.
    A folder at ``path`` that holds files but no finished table is refused.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if is_committed(spark, path):
        return path
    parent, _, name = path.rpartition("/")
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}-{name.replace('=', '-')}"
    write_table(df, attempt, partition_by)
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} holds files of an unfinished write by another tool; remove them first")
    return path


def write_ranks(ranks: DataFrame, path: str) -> str:
    """The whole rank table (page, out_degree, pagerank), written by all tasks in parallel."""
    return write_table(ranks.select("page", "out_degree", "pagerank"), path)


def report_folder_name(label: str, at: datetime) -> str:
    """``<label>_output_folder_<YYYYMMDD_HHMMSS>``, e.g. SQL_Singlenode_output_folder_20240101_120000."""
    return f"{label}_output_folder_{at.strftime('%Y%m%d_%H%M%S')}"


def cluster_label(variant: str, cluster: str) -> str:
    """The report label of a job variant ('SQL' or 'RDD') on a cluster ('single', 'dual', 'quad')."""
    return f"{variant}_{cluster.capitalize()}node"


def report_frame(ranks: DataFrame, seconds: float) -> DataFrame:
    """(value): the two-line report of a rank table's top page, or no row for an empty table."""
    return argmax_page(ranks).select(report_text(seconds, F.col("page"), F.col("pagerank")).alias("value"))


def write_report_text(report: DataFrame, base: str, label: str, at: datetime) -> str:
    """Write the one-row report as one text file in a new folder; return the folder.

    The text writer ends the row with a newline after the report's own final
    newline, so the file ends in an empty line.
    """
    folder = f"{base.rstrip('/')}/{report_folder_name(label, at)}"
    report.coalesce(1).write.mode("errorifexists").text(folder)
    return folder


def read_back_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a written report folder in file order, the final empty line included."""
    from pyspark.sql import functions as F

    text = spark.read.option("wholetext", "true").text(folder)
    body = F.col("value")
    # The file's last newline ends its last line; it does not start another one.
    body = F.when(body.endswith("\n"), body.substr(F.lit(1), F.length(body) - F.lit(1))).otherwise(body)
    return text.select(F.explode(F.split(body, "\n")).alias("value"))
