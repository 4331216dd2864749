"""Readers for the Parquet tables a dump is delivered as.

``link_lines``   one row per dump text line (line_id, dump_file, line)
``link_changes`` the link change feed (change_id, op, source, target, changed_at, received_at)
``run_reports``  one row per ranking run's report file

Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dump_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

LINK_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RUN_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("variant", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("workers", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("report", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def read_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_changes")


def read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")
