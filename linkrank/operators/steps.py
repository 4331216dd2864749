"""The steps of one rank pass as separate DataFrame operators, over pages as given.

``pagerank`` fuses these steps into its id-encoded, co-partitioned loop; here
each step stands alone, so a pass can be inspected or recombined:

    init_ranks -> join_edges_ranks -> edge_contributions -> sum_contributions
               -> fill_missing_inflow -> damped_update -> attach_out_degree
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import page_degrees
from linkrank.operators.pagerank import materialize, split_lookup
from linkrank.session import shuffle_partitions


def init_ranks(degrees: DataFrame) -> DataFrame:
    """(page, out_degree) -> (page, out_degree, pagerank = 1.0)."""
    return degrees.select("page", "out_degree", F.lit(1.0).alias("pagerank"))


def join_edges_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each edge of the bag with its source's out_degree and rank.

    The ranks are materialized: out-degrees tell which sources hold more than a
    partition's fair share of the links, and those meet their links through a
    bounded broadcast.
    """
    ranks = materialize(ranks.select(F.col("page").alias("source"), "out_degree", "pagerank"))
    total = ranks.agg(F.sum("out_degree")).first()[0] or 0
    hot = ranks.where(F.col("out_degree") > max(total // shuffle_partitions(edges.sparkSession), 1)).select("source")
    return split_lookup(edges.select("source", "target"), "source", ranks, hot)


def edge_contributions(joined: DataFrame) -> DataFrame:
    """(source, target, contribution): rank / out_degree of the source, 0 for out_degree 0."""
    return joined.select(
        "source",
        "target",
        F.coalesce(F.try_divide(F.col("pagerank"), F.col("out_degree")), F.lit(0.0)).alias("contribution"),
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """(page, inflow): contributions summed per target, partially aggregated before the shuffle."""
    return contributions.groupBy(F.col("target").alias("page")).agg(F.sum("contribution").alias("inflow"))


def fill_missing_inflow(degrees: DataFrame, inflow: DataFrame, missing_inflow: float = 0.0) -> DataFrame:
    """(page, out_degree, inflow) for every page; ``missing_inflow`` where no edge enters."""
    return degrees.join(inflow, "page", "left").select(
        "page", "out_degree", F.coalesce(F.col("inflow"), F.lit(float(missing_inflow))).alias("inflow")
    )


def damped_update(filled: DataFrame, damping: float = 0.85) -> DataFrame:
    """(page, pagerank) = max(0, (1 - d) + d * inflow)."""
    return filled.select(
        "page", F.greatest(F.lit(1.0 - damping) + F.lit(float(damping)) * F.col("inflow"), F.lit(0.0)).alias("pagerank")
    )


def attach_out_degree(ranks: DataFrame, degrees: DataFrame) -> DataFrame:
    """(page, out_degree, pagerank): new ranks with their page's out-degree (0 if unknown)."""
    return ranks.join(degrees, "page", "left").select(
        "page", F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"), "pagerank"
    )


def one_pass(edges: DataFrame, damping: float = 0.85, missing_inflow: float = 0.0) -> DataFrame:
    """The steps chained once from rank 1.0."""
    degrees = page_degrees(edges)
    ranks = init_ranks(degrees)
    inflow = sum_contributions(edge_contributions(join_edges_ranks(edges, ranks)))
    return attach_out_degree(damped_update(fill_missing_inflow(degrees, inflow, missing_inflow), damping), degrees)
