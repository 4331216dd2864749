"""Page numbers for graph tools that take dense integers instead of long names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.pagerank import encode_pairs, fold_pairs, materialize

#: monotonically_increasing_id keeps the row's place in its partition in this many low bits.
_PLACE_BITS = 33


def numbered_pages(pages: DataFrame) -> DataFrame:
    """(page_id, page): distinct pages numbered from 0 without gaps, in code-point order.

    All tasks sort a range of pages each; only the row count of every range is
    summed up in one place.
    """
    placed = materialize(pages.orderBy("page").select("page", F.monotonically_increasing_id().alias("id")))
    part, place = F.shiftright("id", _PLACE_BITS), F.col("id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    # One row per partition of the sort.
    return placed.join(F.broadcast(starts), part == F.col("part")).select((F.col("start") + place).alias("page_id"), "page")


def numbered_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The page table (page_id, page) and the link table (source_id, target_id, copies) of a bag of links."""
    folded = fold_pairs(edges)
    pages = folded.select(F.explode(F.array("source", "target")).alias("page")).distinct()
    pages = materialize(numbered_pages(pages))
    links = encode_pairs(folded, pages.select(F.col("page").alias("name"), F.col("page_id").alias("page")))
    links = materialize(links.select(F.col("source").alias("source_id"), F.col("target").alias("target_id"), "copies"))
    folded.unpersist()
    return pages, links
