"""Jobs over the raw dump lines: parsing, validation, quarantine, ingest and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.operators import quality as Q
from linkrank.operators import sketches as S
from linkrank.operators.pagerank import materialize, pagerank
from linkrank.session import work_folder
from linkrank.sources.sinks import write_table, write_table_once
from linkrank.sources.tables import read_link_lines
from linkrank.sources.text import write_dump_text


def split_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, source, predicate, target): each line split at single spaces."""
    return L.parse_triples(read_link_lines(spark, data_dir).select("line_id", "line"))


def stripped_dump_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split lines with the first and last character of every term removed."""
    return L.strip_iri_brackets(split_dump_lines(spark, data_dir))


def split_dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, target) of every line with three fields, terms stripped, predicate dropped."""
    return L.split_links(read_link_lines(spark, data_dir).select("line"))


def malformed_dump_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every malformed line with its reason to a new quarantine table; return that table."""
    write_table(Q.malformed_lines(lines), quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_dump_lines(read_link_lines(spark, data_dir), work_folder(spark, "quarantine"))


def dump_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.line_quality_summary(read_link_lines(spark, data_dir).select("dump_file", "line"))


def ingest_edges(lines: DataFrame, edges_path: str, quarantine_path: str) -> DataFrame:
    """Validate lines; write well-formed links to an edge table and the rest to quarantine.

    One scan feeds both outputs: the lines are tagged once and the tagged
    frame is checkpointed, so the two writes do not re-read the input.  Each
    output is written once: a rerun after a stop skips a committed table and
    completes an uncommitted one, so no row is lost or duplicated.
    """
    tagged = materialize(
        lines.select("line_id", "dump_file", "line", Q.malformed_reason("line").alias("reason"))
    )
    links = L.well_formed_links(tagged.where(F.col("reason").isNull()).select("line_id", "dump_file", "line"))
    write_table_once(links.select("line_id", "edition", "source", "predicate", "target"), edges_path)
    write_table_once(
        tagged.where(F.col("reason").isNotNull()).select("line_id", "dump_file", "line", "reason"),
        quarantine_path,
    )
    return lines.sparkSession.read.parquet(edges_path)


def ingested_dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_folder(spark, "ingest")
    return ingest_edges(read_link_lines(spark, data_dir), f"{run}/edges", f"{run}/quarantine")


def write_sample(lines: DataFrame, path: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Write a Bernoulli sample of the dump as text, one file per dump file; return the sampled rows."""
    sample = Q.sample_lines(lines, fraction, seed)
    write_dump_text(sample, path)
    return sample


def sampled_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_link_lines(spark, data_dir)
    sample = write_sample(lines, work_folder(spark, "sample"))
    return sample.select("line_id", "dump_file", "line")


def edition_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.well_formed_links(read_link_lines(spark, data_dir).select("dump_file", "line"))


def distinct_pages_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_pages(edition_links(spark, data_dir))


def degree_quantiles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_degree_quantiles(L.link_edges(read_link_lines(spark, data_dir).select("line")))


def heavy_targets_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.heavy_targets(L.link_edges(read_link_lines(spark, data_dir).select("line")), share=0.01)


def rank_quantiles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank(L.link_edges(read_link_lines(spark, data_dir).select("line")), iterations=10)
    return S.approx_quantiles(ranks, "pagerank")
