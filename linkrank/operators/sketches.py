"""Approximate profiles of a link graph in one cheap pass each.

* distinct pages per edition: HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge map-side, so only one small sketch per task and edition moves.
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), also merged
  map-side; the error bound is on rank position, ``1 / accuracy``.
* heavy-hitter targets: a frequent-items sketch (``approx_top_k``), merged
  map-side like the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Rank error of 1/ACCURACY of the row count: well inside a +-0.001 position bound.
ACCURACY = 100_000
# Items a frequent-items sketch holds; its error is a few times the reciprocal of this.
TRACKED_TARGETS = 50_000


def approx_distinct_pages(links: DataFrame, group: str = "edition", rsd: float = 0.01) -> DataFrame:
    """(group, pages_estimate): estimated distinct sources-or-targets per group."""
    ends = links.select(group, F.explode(F.array("source", "target")).alias("page"))
    return ends.groupBy(group).agg(F.approx_count_distinct("page", rsd).cast("double").alias("pages_estimate"))


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """(quantile, value) rows for an approximate quantile of ``column``."""
    qs = [float(q) for q in quantiles]
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


def approx_degree_quantiles(edges: DataFrame, quantiles=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """(direction, quantile, value): out-degree and in-degree quantiles over pages with such links."""
    out_deg = edges.groupBy("source").agg(F.count(F.lit(1)).alias("degree"))
    in_deg = edges.groupBy("target").agg(F.count(F.lit(1)).alias("degree"))
    parts = []
    for direction, degrees in (("out", out_deg), ("in", in_deg)):
        parts.append(
            approx_quantiles(degrees, "degree", quantiles, accuracy).select(
                F.lit(direction).alias("direction"), "quantile", F.col("value").cast("bigint").alias("value")
            )
        )
    return parts[0].unionByName(parts[1])


def heavy_targets(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """(page, links_estimate): targets entered by more than ``share`` of all links.

    One pass: a frequent-items sketch and the link count come from the same
    aggregate, and only one sketch per task moves.  Estimates are off by at most
    a few ten-thousandths of all links.
    """
    most = math.ceil(1 / share) + 28
    found = edges.agg(F.expr(f"approx_top_k(target, {most}, {TRACKED_TARGETS})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select(F.explode("top").alias("t"), "total")
        .where(F.col("t.count") > F.lit(share) * F.col("total"))
        .select(F.col("t.item").alias("page"), F.col("t.count").cast("double").alias("links_estimate"))
    )
