"""Dump quality: which lines are well formed, why others are not, and trial samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import edition_of, line_quality, malformed_reason


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(line_id, dump_file, line, reason) for every line that is not a well-formed statement."""
    return (
        lines.select("line_id", "dump_file", "line", malformed_reason("line").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def line_quality_summary(lines: DataFrame) -> DataFrame:
    """(edition, reason, lines): line counts per edition and quality class ('ok' or a reason)."""
    return lines.groupBy(
        edition_of("dump_file").alias("edition"), line_quality("line").alias("reason")
    ).agg(F.count(F.lit(1)).alias("lines"))


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction`` (Bernoulli sampling).

    The same seed over the same input gives the same sample: the decision is a
    hash of the seed and the line's id, not of its position in a partition.
    """
    if not (0.0 <= fraction <= 1.0):
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    # The top 53 bits of xxhash64(seed, line_id), mapped to [0, 1): independent of
    # partitioning and order.
    bits = F.shiftright(F.xxhash64(F.lit(seed), F.col("line_id")), 11).cast("double")
    uniform = (bits + F.lit(2.0**52)) / F.lit(2.0**53)
    return lines.where(uniform < F.lit(float(fraction)))
