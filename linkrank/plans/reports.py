"""Jobs over the run reports, and the jobs that write rank tables and report files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import reports as R
from linkrank.operators.links import link_edges
from linkrank.operators.pagerank import pagerank
from linkrank.session import work_folder
from linkrank.sources.sinks import read_back_text, report_frame, write_ranks, write_report_text, write_table
from linkrank.sources.tables import read_link_lines, read_run_reports

# Fixed inputs of the report jobs when the caller gives none: elapsed seconds,
# report label and report time.
DEFAULT_SECONDS = 12.5
DEFAULT_LABEL = "SQL_Singlenode"
DEFAULT_REPORT_TIME = datetime(2000, 1, 1)


def parsed_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_run_reports(read_run_reports(spark, data_dir))


def benchmark_summary_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per variant and cluster size: runs, wall-time statistics and speed-up; written, then returned."""
    path = path or work_folder(spark, "benchmark_summary")
    write_table(R.benchmark_summary(read_run_reports(spark, data_dir)), path)
    return spark.read.parquet(path)


def benchmark_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.benchmark_rank_agreement(read_run_reports(spark, data_dir))


def _ten_pass_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank(link_edges(read_link_lines(spark, data_dir).select("line")), iterations=10)


def rendered_report(spark: SparkSession, data_dir: str, seconds: float = DEFAULT_SECONDS) -> DataFrame:
    """(value): the two-line run report of the ten-pass ranking."""
    return report_frame(_ten_pass_ranks(spark, data_dir), seconds)


def sunk_ranks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the whole ten-pass rank table to a new folder and read it back."""
    path = path or work_folder(spark, "ranks")
    write_ranks(_ten_pass_ranks(spark, data_dir), path)
    return spark.read.parquet(path)


def sunk_report(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    seconds: float = DEFAULT_SECONDS,
    label: str = DEFAULT_LABEL,
    at: datetime = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Write the run report into ``<base>/<label>_output_folder_<time>`` and read its lines back."""
    base = base or work_folder(spark, "reports")
    folder = write_report_text(rendered_report(spark, data_dir, seconds), base, label, at)
    return read_back_text(spark, folder)
