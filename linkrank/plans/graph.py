"""Jobs over a folder of dump tables: graph profiles and rankings of the well-formed links.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``link_lines.parquet``
(and, for change jobs, ``link_changes.parquet``), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import audits
from linkrank.operators import graph as g
from linkrank.operators import ranking as r
from linkrank.operators.links import link_edges, well_formed_links
from linkrank.operators.pagerank import pagerank as run_pagerank
from linkrank.operators.pagerank import pagerank_to_tolerance, pagerank_trace, rank_inflow_by_source
from linkrank.session import work_folder
from linkrank.sources.sinks import write_table
from linkrank.sources.tables import read_link_lines, read_table


def dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bag of (source, target) links of the dump's well-formed lines."""
    return link_edges(read_link_lines(spark, data_dir).select("line"))


def out_degree_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degree(dump_edges(spark, data_dir))


def in_degree_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degree(dump_edges(spark, data_dir))


def sources_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.distinct_sources(dump_edges(spark, data_dir))


def targets_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.distinct_targets(dump_edges(spark, data_dir))


def pages_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.all_pages(dump_edges(spark, data_dir))


def page_degrees_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.page_degrees(dump_edges(spark, data_dir))


def dangling_pages_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.dangling_pages(dump_edges(spark, data_dir))


def pages_without_inlinks_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.pages_without_inlinks(dump_edges(spark, data_dir))


def duplicate_links_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.duplicate_edges(dump_edges(spark, data_dir))


def self_linking_pages_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.self_loop_pages(dump_edges(spark, data_dir))


def degree_histogram_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_histogram(dump_edges(spark, data_dir))


def top_hubs_of_dump(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return g.top_hubs_by_in_degree(dump_edges(spark, data_dir), k)


def predicate_counts_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    links = well_formed_links(read_link_lines(spark, data_dir).select("line"))
    return g.predicate_counts(links)


def graph_summary_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_summary(dump_edges(spark, data_dir))


def edition_summary_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edition_summary(read_link_lines(spark, data_dir).select("dump_file", "line"))


# Rankings ---------------------------------------------------------------------------


def ten_pass_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after ten fed-back passes; pages without in-links at 1 - d = 0.15."""
    return run_pagerank(dump_edges(spark, data_dir), iterations=10, missing_inflow=0.0)


def one_pass_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after a single pass from 1.0, what a loop that never feeds back computes."""
    return run_pagerank(dump_edges(spark, data_dir), iterations=1, missing_inflow=0.0)


def unit_inflow_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten passes where a page without in-links receives inflow 1 and so keeps rank 1.0."""
    return run_pagerank(dump_edges(spark, data_dir), iterations=10, missing_inflow=1.0)


def top_ranked_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return r.top_pages(ten_pass_ranks(spark, data_dir), k)


def top_ranked_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.argmax_page(ten_pass_ranks(spark, data_dir))


def rank_variant_tops(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.compare_variants(dump_edges(spark, data_dir))


def rank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank_trace(dump_edges(spark, data_dir), iterations=10)


def ranks_to_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank_to_tolerance(dump_edges(spark, data_dir), tolerance=1e-6, max_iterations=100)


def link_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_inflow_by_source(dump_edges(spark, data_dir), iterations=10)


def edition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_link_lines(spark, data_dir).select("dump_file", "line")
    return r.keyed_edges(well_formed_links(lines), "edition")


def edition_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(edition, page, out_degree, pagerank): each edition's graph ranked on its own, in one run.

    Pages are keyed by (edition, page), so the disjoint edition graphs share
    one loop and one set of shuffles instead of one job per edition.
    """
    return r.unkey_ranks(run_pagerank(edition_edges(spark, data_dir), iterations=10), "edition")


def ranks_per_edition(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rank every edition on its own and write one rank table partitioned by edition."""
    path = path or work_folder(spark, "edition_ranks")
    write_table(edition_ranks(spark, data_dir), path, partition_by=["edition"])
    # An explicit schema keeps the edition a string whatever its folder name looks like.
    schema = "page string, out_degree bigint, pagerank double, edition string"
    return spark.read.schema(schema).parquet(path).select("edition", "page", "out_degree", "pagerank")


def top_ranked_pages_per_edition(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return r.top_pages_per_group(edition_ranks(spark, data_dir), "edition", k)


# Audits -----------------------------------------------------------------------------


def links_between_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the dump and of the trial dumps that lead from one edition to another."""
    lines = read_link_lines(spark, data_dir).select("line")
    return audits.edition_cross_links(link_edges(lines.union(read_table(spark, data_dir, "trial_lines").select("line"))))


def leaders_of_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category page, its members' ten-pass ranks and the member that leads."""
    return audits.category_leaders(dump_edges(spark, data_dir), ten_pass_ranks(spark, data_dir))


def gap_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every page's ten-pass rank is from its rank at convergence."""
    return audits.rank_convergence_gap(dump_edges(spark, data_dir))
