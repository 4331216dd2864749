"""Approximate profiles against exact brute force; sinks refuse to overwrite and read back whole."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import sketches as S
from linkrank.operators.links import link_edges, well_formed_links
from linkrank.sources.sinks import (
    cluster_label,
    read_back_text,
    report_folder_name,
    write_report_text,
    write_table,
    write_table_once,
)
from linkrank.sources.tables import read_link_lines


@pytest.fixture(scope="module")
def links(spark, sf001):
    return well_formed_links(read_link_lines(spark, sf001).select("dump_file", "line")).cache()


def test_distinct_pages_within_five_percent(links):
    est = {r["edition"]: r["pages_estimate"] for r in S.approx_distinct_pages(links).collect()}
    ends = links.select("edition", F.explode(F.array("source", "target")).alias("p")).distinct()
    exact = {r["edition"]: r["count"] for r in ends.groupBy("edition").count().collect()}
    assert est.keys() == exact.keys()
    for e, n in exact.items():
        assert abs(est[e] - n) <= 0.05 * n


def _position_ok(values, value, q, tol=0.001):
    values = sorted(values)
    n = len(values)
    lo, hi = (q - tol) * n, (q + tol) * n
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(lo - 1 <= p <= hi + 1 for p in positions)


def test_degree_quantiles_positions(links):
    edges = links.select("source", "target")
    est = S.approx_degree_quantiles(edges).collect()
    outs = [r["out_degree"] for r in g.out_degree(edges).collect()]
    ins = [r["in_degree"] for r in g.in_degree(edges).collect()]
    for r in est:
        values = outs if r["direction"] == "out" else ins
        assert _position_ok(values, r["value"], r["quantile"]), r


def test_heavy_targets_bounds(links):
    edges = links.select("source", "target")
    n = edges.count()
    exact = {r["page"]: r["in_degree"] for r in g.in_degree(edges).collect()}
    est = {r["page"]: r["links_estimate"] for r in S.heavy_targets(edges).collect()}
    assert {p for p, c in exact.items() if c >= 0.011 * n} <= est.keys()
    assert all(exact[p] >= 0.009 * n and abs(est[p] - exact[p]) <= 0.001 * n for p in est)


def test_write_table_refuses_existing_folder(spark, scratch_dir):
    df = spark.range(5)
    write_table(df, f"{scratch_dir}/t")
    with pytest.raises(Exception):
        write_table(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 5


def test_write_once_skips_committed_table(spark, scratch_dir):
    write_table_once(spark.range(5), f"{scratch_dir}/w")
    write_table_once(spark.range(5), f"{scratch_dir}/w")
    assert spark.read.parquet(f"{scratch_dir}/w").count() == 5


def test_report_folder_and_lines(spark, scratch_dir):
    at = dt.datetime(2001, 2, 3, 4, 5, 6)
    assert report_folder_name(cluster_label("SQL", "single"), at) == "SQL_Singlenode_output_folder_20010203_040506"
    report = spark.createDataFrame([("line one\nline two\n",)], "value string")
    folder = write_report_text(report, scratch_dir, "SQL_Singlenode", at)
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    assert [r["value"] for r in read_back_text(spark, folder).collect()] == ["line one", "line two", ""]
    with pytest.raises(Exception):
        write_report_text(report, scratch_dir, "SQL_Singlenode", at)


def test_link_edges_count_equals_well_formed_lines(spark, sf001):
    lines = read_link_lines(spark, sf001)
    assert link_edges(lines).count() == lines.where(F.col("line").rlike(r"^<[^<> ]+> <[^<> ]+> <[^<> ]+> \.\z")).count()
