"""Connected components: pages joined by any chain of links, whatever their direction.

Every round relinks each node's neighbours to the smallest node that it knows
of, first the larger neighbours, then the smaller ones.  Components shrink to
stars around their smallest node in a number of rounds that grows with the
logarithm of their size, also along long chains.  Neighbourhoods are never
gathered: they are summed up with partial aggregates, and the nodes that hold
more links than one partition's fair share meet their summary by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import encode_pairs, fold_pairs, hot_keys, materialize, page_dictionary, split_lookup
from linkrank.session import shuffle_partitions


def _with_smallest(links: DataFrame, summary: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``low``, the smallest node known to ``a``; ``summary`` has a, low and links."""
    n = shuffle_partitions(links.sparkSession)
    total = summary.agg(F.sum("links")).first()[0] or 0
    # Fewer than n nodes can hold more than an n-th of all links.
    hot = summary.where(F.col("links") > max(total // n, 1)).select("a")
    return split_lookup(links, "a", summary.select("a", "low"), None if hot.isEmpty() else hot)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b) of comparable ids; a component is named by its smallest node.

    Nodes that occur only in links to themselves or to null are left out, since
    they are joined with nothing.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        summary = materialize(
            both.groupBy("a").agg(
                F.least(F.min("b"), F.col("a")).alias("low"),
                F.count(F.lit(1)).alias("links"),
                F.count(F.when(F.col("b") < F.col("a"), 1)).alias("below"),
            )
        )
        # Stars around their smallest node: the others have that one link only.
        if summary.where("below > 1 or (below = 1 and links > 1)").isEmpty():
            return summary.select(F.col("a").alias("node"), F.col("low").alias("component"))
        larger = _with_smallest(both, summary).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.distinct())
        smallest = materialize(larger.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("links")))
        smaller = _with_smallest(larger, smallest)
        links = materialize(
            smaller.select(
                F.explode(
                    F.array(
                        F.struct(F.col("a"), F.col("low").alias("b")),
                        F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                    )
                ).alias("link")
            )
            .select("link.a", "link.b")
            .where("a <> b")
            .distinct()
        )


def named_components(members: DataFrame, names: DataFrame) -> DataFrame:
    """(page, component, component_pages) from members (node, component) and names (page, name).

    Pages without a row in ``members`` are components of their own.  A component
    is named by its smallest page in code-point order.
    """
    n = shuffle_partitions(names.sparkSession)
    pages = materialize(
        names.join(members.withColumnRenamed("node", "page"), "page", "left").select(
            "name", F.coalesce("component", "page").alias("component")
        )
    )
    figures = pages.groupBy("component").agg(F.min("name").alias("smallest"), F.count(F.lit(1)).alias("component_pages"))
    return split_lookup(pages, "component", figures, hot_keys(pages, "component", n)).select(
        F.col("name").alias("page"), F.col("smallest").alias("component"), "component_pages"
    )


def link_components(edges: DataFrame) -> DataFrame:
    """(page, component, component_pages): the islands of the link graph, between which no rank can flow.

    ``edges`` is a bag of (source, target) links.  Repeated links, self-links
    and the direction of links make no difference.
    """
    folded = fold_pairs(edges)
    dictionary = page_dictionary(folded)
    links = encode_pairs(folded, dictionary).select(F.col("source").alias("a"), F.col("target").alias("b"))
    members = connected_components(links)
    folded.unpersist()
    return named_components(members, dictionary.select("page", "name"))
