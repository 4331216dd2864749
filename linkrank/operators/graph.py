"""Pages and degrees of a link graph held as a bag of (source, target) edges.

Every aggregate here is a hash aggregate with a map-side partial step, so a hub
page that receives a large share of all links is pre-counted inside each task
and costs one shuffled row per task, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edge_copies(edges: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs with their number of copies in the bag."""
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("copies"))


def out_degree(edges: DataFrame) -> DataFrame:
    """(page, out_degree) for every page that links out; duplicates and self-links count."""
    return edges.groupBy(F.col("source").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """(page, in_degree) for every page that is linked to; duplicates and self-links count."""
    return edges.groupBy(F.col("target").alias("page")).agg(F.count(F.lit(1)).alias("in_degree"))


def distinct_sources(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("source").alias("page")).distinct()


def distinct_targets(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("target").alias("page")).distinct()


def page_ends(edges: DataFrame) -> DataFrame:
    """One row per edge end: (page, o, i), the links it adds to the page's out- and in-degree.

    ``edges`` may carry a ``copies`` column (one row standing for several links).
    """
    n = F.col("copies") if "copies" in edges.columns else F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("page"), n.alias("o"), zero.alias("i")),
                F.struct(F.col("target").alias("page"), zero.alias("o"), n.alias("i")),
            )
        ).alias("e")
    ).select("e.page", "e.o", "e.i")


def page_table(edges: DataFrame) -> DataFrame:
    """(page, out_degree, in_degree) for every page, zero where a direction has no link.

    Both ends of every link are counted per page inside each task first, so one
    shuffle of partial counts is all that moves.
    """
    return (
        page_ends(edges)
        .groupBy("page")
        .agg(F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))
    )


def all_pages(edges: DataFrame) -> DataFrame:
    """Every page: the union of sources and targets, each once."""
    return page_ends(edges).select("page").distinct()


def page_degrees(edges: DataFrame) -> DataFrame:
    """(page, out_degree) for every page, 0 for pages that link nowhere."""
    return page_table(edges).select("page", "out_degree")


def dangling_pages(edges: DataFrame) -> DataFrame:
    """Pages that are linked to but link nowhere, with their in-degree."""
    return page_table(edges).where("out_degree = 0").select("page", "in_degree")


def pages_without_inlinks(edges: DataFrame) -> DataFrame:
    """Pages that link out but that no link enters, with their out-degree."""
    return page_table(edges).where("in_degree = 0").select("page", "out_degree")


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Links that occur more than once, with their number of copies."""
    return edge_copies(edges).where("copies > 1")


def self_loop_pages(edges: DataFrame) -> DataFrame:
    """Pages that link to themselves, with the number of such links."""
    return (
        edges.where(F.col("source") == F.col("target"))
        .groupBy(F.col("source").alias("page"))
        .agg(F.count(F.lit(1)).alias("self_links"))
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """(direction, degree, pages): how many pages have each out- and in-degree (0 included)."""
    pages = page_table(edges)
    by_direction = pages.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.direction", "d.degree")
    return by_direction.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("pages"))


def top_hubs_by_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k most linked-to pages, ties by page; positions 1..k.

    ``orderBy().limit()`` plans as a take-ordered top-k: each task keeps its k
    best rows, so no full sort of the page table happens.
    """
    top = in_degree(edges).orderBy(F.desc("in_degree"), F.asc("page")).limit(k)
    return _number_rows(top, [F.desc("in_degree"), F.asc("page")]).select("position", "page", "in_degree")


def _number_rows(top: DataFrame, order: list) -> DataFrame:
    """Positions 1..n over an already limited, small frame."""
    from pyspark.sql import Window

    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def predicate_counts(links: DataFrame) -> DataFrame:
    """Per predicate: number of links and distinct sources."""
    per_pair = links.groupBy("predicate", "source").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("predicate").agg(
        F.sum("n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("sources")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One-row profile: links, distinct links, self-links, pages, dangling, no in-links, hub links.

    Both halves start from the same fold into pairs, so the dump is scanned
    and shuffled once (the second use reads the reused exchange).
    """
    pairs = edge_copies(edges)
    pair_stats = pairs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("links"),
        F.count(F.lit(1)).alias("distinct_links"),
        F.coalesce(F.sum(F.when(F.col("source") == F.col("target"), F.col("copies"))), F.lit(0))
        .cast("bigint")
        .alias("self_links"),
    )
    pages = page_table(pairs).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_inlinks"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("hub_links"),
    )
    # Stack the two one-row aggregates and fold them into one row (no join needed).
    cols = ["links", "distinct_links", "self_links", "pages", "dangling", "no_inlinks", "hub_links"]
    return (
        pair_stats.unionByName(pages, allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in cols])
        .select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


def edition_summary(lines: DataFrame) -> DataFrame:
    """Per edition: lines, well-formed links, distinct links, pages and linking pages.

    Every line is folded into (edition, source, target) with a count,
    malformed lines into a null pair; line, link and page counts all derive
    from that partially aggregated fold.
    """
    from linkrank.functions.lines import edition_of, field, fields, is_well_formed, strip_ends

    parts = fields("line")
    ok = is_well_formed("line")
    tagged = lines.select(
        edition_of("dump_file").alias("edition"),
        F.when(ok, strip_ends(field(parts, 1))).alias("source"),
        F.when(ok, strip_ends(field(parts, 3))).alias("target"),
    )
    pairs = tagged.groupBy("edition", "source", "target").agg(F.count(F.lit(1)).alias("copies"))
    linked = F.col("source").isNotNull()
    per_edition = pairs.groupBy("edition").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(linked, F.col("copies"))), F.lit(0)).cast("bigint").alias("links"),
        F.count(F.when(linked, 1)).alias("distinct_links"),
    )
    # Malformed lines give a null page, which the counts below skip.
    ends = pairs.select(
        "edition",
        F.explode(
            F.array(
                F.struct(F.col("source").alias("page"), F.lit(1).alias("o")),
                F.struct(F.col("target").alias("page"), F.lit(0).alias("o")),
            )
        ).alias("e"),
    ).select("edition", "e.page", "e.o")
    page_counts = (
        ends.groupBy("edition", "page")
        .agg(F.max("o").alias("is_source"))
        .groupBy("edition")
        .agg(
            F.count("page").alias("pages"),
            F.coalesce(F.sum(F.when(F.col("page").isNotNull(), F.col("is_source"))), F.lit(0))
            .cast("bigint")
            .alias("sources"),
        )
    )
    return per_edition.join(page_counts, "edition", "left").select(
        "edition",
        "lines",
        "links",
        "distinct_links",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("sources", F.lit(0)).alias("sources"),
    )
