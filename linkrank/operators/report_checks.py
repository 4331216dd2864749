"""Checks of run reports: rank again what each run read, and compare.

All dumps are ranked together, as one graph of many parts without links between
them, so thousands of small graphs cost as many shuffles as one.  Each kind of
run has its own number of passes over that graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.reports import parsed_report
from linkrank.operators.pagerank import DEFAULT_DAMPING, hot_keys, materialize, prepare_graph, run_passes, split_lookup
from linkrank.operators.ranking import keyed_edges
from linkrank.session import shuffle_partitions

#: Passes, and inflow of a page that no link enters, by the kind of run.
PASSES_OF = {"SQL": (1, 0.0), "RDD": (10, 1.0)}
#: Ranks this close, relative to the larger one, are equal.
TOLERANCE = 1e-9


def _equal(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))


def report_vs_ranks(runs: DataFrame, links: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(run_id, dump_id, variant, page_agrees, rank_agrees) for every run.

    ``runs`` has run_id, dump_id, variant and report; ``links`` has one row per
    link: dump_id, source and target.  ``page_agrees`` tells whether the reported
    page is one of its dump's highest-ranked pages, ``rank_agrees`` whether the
    reported rank is the highest.  Both are null where the report does not say,
    the dump has no links, or the kind of run is unknown.
    """
    n = shuffle_partitions(runs.sparkSession)
    report = F.col("said")
    page = F.when(report["rank"].isNotNull(), report["page"])
    read = materialize(
        runs.select("run_id", "dump_id", "variant", parsed_report("report").alias("said")).select(
            "run_id", F.struct("dump_id", "variant", page.alias("page")).alias("claim"), report["rank"].alias("rank")
        )
    )
    claims = read.where("claim.page is not null").select("claim").distinct()
    wanted = claims.select("claim.dump_id").distinct()
    graph = prepare_graph(keyed_edges(links.join(wanted, "dump_id", "left_semi"), "dump_id"))
    try:
        ranks = [
            run_passes(graph, passes, damping, inflow).select(
                F.struct(F.col("page.g").alias("dump_id"), F.lit(variant).alias("variant"), F.col("page.p").alias("page")).alias("claim"),
                "pagerank",
            )
            for variant, (passes, inflow) in PASSES_OF.items()
        ]
    finally:
        graph.release()
    ranks = reduce(DataFrame.union, ranks)
    tops = ranks.groupBy("claim.dump_id", "claim.variant").agg(F.max("pagerank").alias("top"))
    held = (
        claims.join(ranks, "claim", "left")
        .select("claim", "claim.dump_id", "claim.variant", "pagerank")
        .join(tops, ["dump_id", "variant"], "left")
        .select(
            "claim",
            "top",
            F.when(F.col("top").isNotNull(), F.coalesce(_equal(F.col("pagerank"), F.col("top")), F.lit(False))).alias("page_agrees"),
        )
    )
    # Many runs may make one claim; it then reaches them by broadcast.
    made = read.where("claim.page is not null")
    judged = split_lookup(made, "claim", held, hot_keys(made, "claim", n)).select(
        "run_id", "claim", "page_agrees", _equal(F.col("rank"), F.col("top")).alias("rank_agrees")
    )
    unknown = F.lit(None).cast("boolean")
    silent = read.where("claim.page is null").select("run_id", "claim", unknown.alias("page_agrees"), unknown.alias("rank_agrees"))
    return judged.union(silent).select("run_id", "claim.dump_id", "claim.variant", "page_agrees", "rank_agrees")
