"""The single steps of a rank pass, each as a job over the dump's well-formed links from rank 1.0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import steps as S
from linkrank.operators.graph import page_degrees
from linkrank.plans.graph import dump_edges


def starting_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.init_ranks(page_degrees(dump_edges(spark, data_dir)))


def links_with_source_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = dump_edges(spark, data_dir)
    return S.join_edges_ranks(edges, S.init_ranks(page_degrees(edges)))


def link_contributions_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.edge_contributions(links_with_source_ranks(spark, data_dir))


def inflow_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sum_contributions(link_contributions_first_pass(spark, data_dir))


def filled_inflow_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = dump_edges(spark, data_dir)
    degrees = page_degrees(edges)
    inflow = S.sum_contributions(S.edge_contributions(S.join_edges_ranks(edges, S.init_ranks(degrees))))
    return S.fill_missing_inflow(degrees, inflow, 0.0)


def damped_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.damped_update(filled_inflow_first_pass(spark, data_dir), 0.85)


def ranks_with_degrees_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.one_pass(dump_edges(spark, data_dir))
