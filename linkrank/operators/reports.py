"""Run reports: parse each report file's text and summarise the benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.reports import parsed_report


def parse_run_reports(reports: DataFrame) -> DataFrame:
    """(report_id, variant, cluster, elapsed_seconds, page, rank, complete) per report row."""
    return reports.select(
        "report_id", "variant", "cluster", parsed_report("report").alias("p")
    ).select(
        "report_id",
        "variant",
        "cluster",
        "p.elapsed_seconds",
        "p.page",
        "p.rank",
        "p.complete",
    )


def benchmark_summary(reports: DataFrame) -> DataFrame:
    """Per (variant, cluster): runs, mean/min/max seconds and speed-up over the single-node mean.

    The speed-up divides by the same variant's single-node mean, found with a
    window over the (few) summary rows of that variant.
    """
    timed = parse_run_reports(reports).where(F.col("elapsed_seconds").isNotNull())
    per_cell = timed.groupBy("variant", "cluster").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("elapsed_seconds").alias("mean_seconds"),
        F.min("elapsed_seconds").alias("min_seconds"),
        F.max("elapsed_seconds").alias("max_seconds"),
    )
    single_mean = F.max(F.when(F.col("cluster") == "single", F.col("mean_seconds"))).over(
        Window.partitionBy("variant")
    )
    return per_cell.withColumn("speedup", single_mean / F.col("mean_seconds"))


def benchmark_rank_agreement(reports: DataFrame) -> DataFrame:
    """Per variant: runs with a top page, distinct top pages, and the spread of top ranks."""
    parsed = parse_run_reports(reports).where(F.col("rank").isNotNull() & F.col("page").isNotNull())
    return parsed.groupBy("variant").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("page").alias("top_pages"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.try_divide(F.max("rank") - F.min("rank"), F.max("rank")).alias("relative_spread"),
    )
