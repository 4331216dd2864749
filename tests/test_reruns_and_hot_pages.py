"""Hot pages, reruns after a stop, late changes and exact text reading, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import all_pages, dangling_pages, in_degree, out_degree, page_degrees, pages_without_inlinks
from linkrank.operators.pagerank import pagerank, prepare_graph
from linkrank.operators.steps import one_pass
from linkrank.sources.sinks import write_table_once
from linkrank.streaming.changes import read_change_stream, read_current_links, read_in_degree, start_link_merge

# a links to b and c, b to c (twice), c to a; d links to itself and to a.
LINKS = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "c"), ("c", "a"), ("d", "d"), ("d", "a"), ("a", "e")]


def links(spark, rows=LINKS):
    return spark.createDataFrame(rows, "source string, target string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_degrees_by_hand(spark):
    df = links(spark)
    assert as_dict(out_degree(df)) == {"a": 3, "b": 2, "c": 1, "d": 2}
    assert as_dict(in_degree(df)) == {"a": 2, "b": 1, "c": 3, "d": 1, "e": 1}
    assert as_dict(page_degrees(df)) == {"a": 3, "b": 2, "c": 1, "d": 2, "e": 0}
    assert as_dict(dangling_pages(df)) == {"e": 1}
    assert pages_without_inlinks(df).collect() == []
    assert {r[0] for r in all_pages(df).collect()} == set("abcde")


def test_one_pass_by_hand(spark):
    # Inflow: a 1/1 + 1/2, b 1/3, c 1/3 + 2/2, d 1/2, e 1/3.
    inflow = {"a": 1.5, "b": 1 / 3, "c": 4 / 3, "d": 0.5, "e": 1 / 3}
    got = {r["page"]: r["pagerank"] for r in one_pass(links(spark)).collect()}
    assert got == {k: pytest.approx(0.15 + 0.85 * v) for k, v in inflow.items()}


def test_page_degrees_take_one_shuffle(spark):
    plan = page_degrees(links(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_struct_pages_keep_their_ranks(spark):
    star = [("hub", f"p{i}") for i in range(300)] + [(f"p{i}", "sink") for i in range(300)] + LINKS
    plain = {r["page"]: r["pagerank"] for r in pagerank(links(spark, star), partitions=1).collect()}
    keyed = links(spark, star).select(
        *[F.struct(F.lit("en").alias("edition"), F.col(c).alias("page")).alias(c) for c in ("source", "target")]
    )
    split = {r["page"]["page"]: r["pagerank"] for r in pagerank(keyed, partitions=8).collect()}
    assert split == {k: pytest.approx(v, abs=1e-12) for k, v in plain.items()}


def test_no_partition_holds_a_hot_source(spark):
    star = [("hub", f"p{i}") for i in range(4000)]
    graph = prepare_graph(links(spark, star), partitions=8)
    try:
        parts = graph.hot_pairs.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in parts) == 4000
        assert max(r["count"] for r in parts) < 1000
        assert graph.pairs.count() == 0
    finally:
        graph.release()


def test_write_once_after_a_stop(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    write_table_once(spark.range(5), path)
    write_table_once(spark.range(9), path)
    assert spark.read.parquet(path).count() == 5
    unfinished = f"{scratch_dir}/unfinished"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    with pytest.raises(FileExistsError):
        write_table_once(spark.range(5), unfinished)
    assert spark.read.parquet(unfinished).count() == 5


def test_late_changes_still_count(spark, scratch_dir):
    # Made-up change events; the removal arrives in the last file, 80 days behind the newest arrival.
    day = dt.datetime(2026, 3, 1)
    schema = "change_id long, op string, source string, target string, changed_at timestamp, received_at timestamp"
    files = [
        [(1, "add", "a", "x", day, day)],
        [(2, " ADD ", "b", "y", day, day + dt.timedelta(days=90)), (1, "add", "a", "x", day, day)],
        [(3, "remove", "a", "b", day, day + dt.timedelta(days=10)), (4, "add", "a", "b", day - dt.timedelta(days=1), day)],
    ]
    base = links(spark).groupBy("source", "target").agg(F.count("*").alias("copies"))
    expected = {(s, t): LINKS.count((s, t)) for s, t in LINKS}
    steps = [{("a", "x"): 1}, {("b", "y"): 1}, {("a", "b"): 0}]
    for number, (rows, step) in enumerate(zip(files, steps)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/feed/part-{number}")
        stream = read_change_stream(spark, f"{scratch_dir}/feed/*")
        start_link_merge(stream, base, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        expected |= step
        present = {k: v for k, v in expected.items() if v}
        got = {(r["source"], r["target"]): r["copies"] for r in read_current_links(spark, f"{scratch_dir}/out").collect()}
        assert got == present
        degrees = {}
        for (_, target), copies in present.items():
            degrees[target] = degrees.get(target, 0) + copies
        assert as_dict(read_in_degree(spark, f"{scratch_dir}/out")) == degrees


def test_batches_write_only_the_links_they_change(spark, scratch_dir):
    # Made-up links and change events: each file removes one link and adds the one removed before again.
    day = dt.datetime(2026, 3, 1)
    schema = "change_id long, op string, source string, target string, changed_at timestamp, received_at timestamp"
    base = spark.range(1000).select(F.concat(F.lit("p"), "id").alias("source"), F.lit("hub").alias("target"), F.lit(2).cast("long").alias("copies"))
    for number in range(5):
        at = day + dt.timedelta(days=number)
        rows = [(2 * number, "remove", f"p{number}", "hub", at, at)]
        rows += [(2 * number + 1, "add", f"p{number - 1}", "hub", at, at)] if number else []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/feed/part-{number}")
    stream = read_change_stream(spark, f"{scratch_dir}/feed/*", 1)
    start_link_merge(stream, base, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{scratch_dir}/out/links").groupBy("batch_id").count().collect()
    assert len(written) == 5 and all(r["count"] <= 6 for r in written)
    assert read_current_links(spark, f"{scratch_dir}/out").where("copies = 2").count() == 999
    assert as_dict(read_in_degree(spark, f"{scratch_dir}/out")) == {"hub": 1998}


def test_links_are_looked_up_without_their_names(spark, scratch_dir):
    # Made-up links with very long names, 8 MB in all, and one change event.
    name = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(32)])
    base = spark.range(2000).select(name.alias("source"), F.lit("hub").alias("target"), F.lit(1).cast("long").alias("copies"))
    day = dt.datetime(2026, 3, 1)
    schema = "change_id long, op string, source string, target string, changed_at timestamp, received_at timestamp"
    spark.createDataFrame([(1, "remove", base.first()["source"], "hub", day, day)], schema).write.parquet(f"{scratch_dir}/feed/part-0")

    def cached():
        return {r.id(): r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    before = cached()
    stream = read_change_stream(spark, f"{scratch_dir}/feed/*")
    start_link_merge(stream, base, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sum(size for rdd, size in cached().items() if rdd not in before) < 1_000_000
    assert as_dict(read_in_degree(spark, f"{scratch_dir}/out")) == {"hub": 1999}
