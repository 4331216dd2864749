"""Hubs and authorities: pages that list well, and pages that good lists link to.

Each pass sends hub scores along the links and authority scores back.  The links
are laid out twice, by source and by target, so that a pass moves only the
partial sums.  The pages that hold more links than one partition's fair share
keep theirs spread over all partitions and meet their score by broadcast.

Scores grow with every pass by a factor that each group of links has for itself.
They are brought back to a largest authority of 1 per group every few passes,
which the final scaling makes irrelevant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import (
    encode_pairs,
    fold_pairs,
    hot_keys,
    lay_out,
    materialize,
    page_dictionary,
    split_lookup,
)
from linkrank.session import shuffle_partitions

#: Passes between two rescalings: two sums over the links of a page in each.
RESCALE_EVERY = 4


@dataclass
class _Side:
    """Links laid out by one of their ends, apart from those of hot pages."""

    end: str
    cold: DataFrame
    hot: DataFrame | None
    hot_pages: DataFrame | None

    @classmethod
    def by(cls, end: str, links: DataFrame, partitions: int) -> _Side:
        hot = hot_keys(links, end, partitions)
        if hot is None:
            return cls(end, lay_out(links, end, partitions, sort=True), None, None)
        few = F.broadcast(hot)
        return cls(
            end,
            lay_out(links.join(few, end, "left_anti"), end, partitions, sort=True),
            links.join(few, end, "left_semi").persist(),
            hot,
        )

    def passed_on(self, scores: DataFrame) -> DataFrame:
        """Scores (page, group, score) summed over the links from this end to the other."""
        other = "target" if self.end == "source" else "source"
        scores = scores.select(F.col("page").alias(self.end), "group", "score")
        met = self.cold.join(scores.hint("merge"), self.end)
        if self.hot is not None:
            few = scores.join(F.broadcast(self.hot_pages), self.end, "left_semi")
            met = met.unionByName(self.hot.join(F.broadcast(few), self.end))
        return met.groupBy(F.col(other).alias("page")).agg(
            F.min("group").alias("group"), F.sum(F.col("copies") * F.col("score")).alias("score")
        )

    def release(self) -> None:
        for kept in (self.cold, self.hot):
            if kept is not None:
                kept.unpersist()


def _scaled(scores: DataFrame, total: Column, partitions: int) -> DataFrame:
    """``scores`` divided by a total over their group."""
    totals = scores.groupBy("group").agg(total.alias("total"))
    return split_lookup(scores, "group", totals, hot_keys(scores, "group", partitions)).select(
        "page", "group", (F.col("score") / F.col("total")).alias("score")
    )


def hub_authority_scores(links: DataFrame, group: str = "edition", passes: int = 10) -> DataFrame:
    """(``group``, page, hub, authority) for every page of each group's own link graph.

    ``links`` holds one row per link: ``group``, ``source`` and ``target``.
    Repeated links and self-links count.  Every page starts with hub 1; each
    pass sums hubs over incoming links into authorities, then authorities over
    outgoing links into hubs.  Squares of either score sum to 1 within a group.
    Rows with a null end or group are left out.
    """
    if isinstance(passes, bool) or not isinstance(passes, int) or passes < 1:
        raise ValueError(f"passes must be a positive integer, got {passes!r}")
    n = shuffle_partitions(links.sparkSession)
    keyed = links.where(F.col(group).isNotNull()).select(
        *[F.when(F.col(end).isNotNull(), F.struct(F.col(group).alias("g"), F.col(end).alias("p"))).alias(end) for end in ("source", "target")]
    )
    folded = fold_pairs(keyed)
    dictionary = page_dictionary(folded)
    pairs = materialize(encode_pairs(folded, dictionary, n))
    folded.unpersist()
    by_source, by_target = _Side.by("source", pairs, n), _Side.by("target", pairs, n)
    hubs = dictionary.where("out_degree > 0").select("page", F.col("name.g").alias("group"), F.lit(1.0).alias("score"))
    try:
        for done in range(1, passes + 1):
            # Written once a pass: hot pages read the scores twice, which would double the plan each time.
            authorities = materialize(by_source.passed_on(hubs))
            if done % RESCALE_EVERY == 0 or done == passes:
                authorities = materialize(_scaled(authorities, F.max("score"), n))
            hubs = by_target.passed_on(authorities)
            if by_source.hot is not None:
                hubs = materialize(hubs)
        hubs = materialize(hubs)
    finally:
        by_source.release()
        by_target.release()
    length = F.sqrt(F.sum(F.col("score") * F.col("score")))
    named = dictionary.select("page", "name")
    for column, scores in (("hub", _scaled(_scaled(hubs, F.max("score"), n), length, n)), ("authority", _scaled(authorities, length, n))):
        named = named.join(scores.select("page", F.col("score").alias(column)), "page", "left")
    return named.select(
        F.col("name.g").alias(group), F.col("name.p").alias("page"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")]
    )
