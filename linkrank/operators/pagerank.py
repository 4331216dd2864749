"""Damped PageRank over a bag of (source, target) edges.

Definition (not normalised, rank at dangling pages is not redistributed)::

    out(u)     number of edges leaving u (duplicates and self-links count)
    r0(v)      1.0
    in_k(v)    sum over edges u->v of r_k(u) / out(u), or ``missing_inflow`` if no edge enters v
    r_k+1(v)   max(0, (1 - d) + d * in_k(v))

Execution plan, chosen for large skewed graphs:

* The edge bag is folded once into distinct pairs with a copy count (a hash
  aggregate with map-side combine, so repeated links cost nothing downstream).
* Pairs are hash-partitioned by source into ``n`` partitions and kept; the
  rank state is hash-partitioned by page into the same ``n`` partitions.  The
  per-pass join of pairs to their source's rank is then co-partitioned: the
  edges are never shuffled again.
* Sources holding more pairs than one partition's fair share ("hot" sources,
  at most ``n`` of them by construction) are split out: their pairs are spread
  over all partitions and meet their source's rank through a broadcast of at
  most ``n`` rows.  No task ever holds a hot source's whole adjacency.
* Contributions are summed per target with a partial aggregate before the
  shuffle, so a hub target costs one row per task.
* The sums are joined to the fixed page table (not to the previous ranks), so
  each pass adds one linear step to the plan.  Passes are chained lazily and
  the state is checkpointed to the session's checkpoint folder every five
  passes, which cuts lineage, keeps plans small and survives executor loss.
  With hot sources each pass reads the state twice, so it is checkpointed after every one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir, shuffle_partitions

DEFAULT_ITERATIONS = 10
DEFAULT_DAMPING = 0.85


def validate_parameters(iterations: int, damping: float, missing_inflow: float = 0.0) -> None:
    if isinstance(iterations, bool) or not isinstance(iterations, int) or iterations < 0:
        raise ValueError(f"iterations must be a non-negative integer, got {iterations!r}")
    if not (0.0 <= float(damping) <= 1.0):
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")
    if float(missing_inflow) < 0.0:
        raise ValueError(f"missing_inflow must be non-negative, got {missing_inflow!r}")


def materialize(df: DataFrame, keep_in_memory: bool = False) -> DataFrame:
    """Cut lineage: write ``df`` to the session's checkpoint folder (eagerly).

    The checkpoint is reliable storage, so losing an executor afterwards costs
    a re-read, not a recomputation from the raw dump.  ``keep_in_memory`` also
    caches the checkpointed rows for frames read on every pass.
    """
    ensure_checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    if keep_in_memory:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def lay_out(df: DataFrame, key: str, partitions: int, sort: bool = False, eager: bool = True) -> DataFrame:
    """Cache ``df`` laid out as ``hashpartitioning(key, partitions)`` (optionally sorted by key).

    The cached frame carries that partitioning into every later plan, so joins
    on ``key`` against frames partitioned the same way need no exchange.
    ``eager`` fills the cache now; otherwise the first use fills it.
    """
    laid_out = df.repartition(partitions, key)
    if sort:
        laid_out = laid_out.sortWithinPartitions(key)
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        laid_out.count()
    return laid_out


def materialize_partitioned(df: DataFrame, key: str, partitions: int, sort: bool = False) -> DataFrame:
    """Checkpoint ``df``, then cache it laid out by ``key``.

    A checkpoint forgets how its rows were partitioned; the cached copy laid
    out from it restores that, and lost cache blocks are rebuilt from the
    checkpoint, not from the raw input.
    """
    return lay_out(materialize(df), key, partitions, sort)


@dataclass
class LinkGraph:
    """A link graph laid out for repeated rank passes.

    pairs      (source, target, copies), cold sources only, hash-partitioned by source
    hot_pairs  (source, target, copies) of hot sources, spread over all partitions, or None
    hot_pages  (page) of hot sources, at most ``partitions`` rows, or None
    pages      (page, out_degree) for every page, hash-partitioned by page
    names      (page, name): the page id and the page as given (the checkpointed dictionary)

    Inside the graph a page is a dense 64-bit id, so every per-pass join,
    shuffle and aggregate works on longs instead of long IRI strings.
    """

    pairs: DataFrame
    hot_pairs: DataFrame | None
    hot_pages: DataFrame | None
    pages: DataFrame
    names: DataFrame
    partitions: int
    held: list = field(default_factory=list)
    passing: DataFrame | None = None

    def release(self) -> None:
        self.pass_on(None)
        for df in self.held:
            df.unpersist()
        self.held.clear()

    def pass_on(self, state: DataFrame | None) -> None:
        """Hold the state of the newest chained pass and let go of the one before."""
        if self.passing is not None:
            self.passing.unpersist()
        self.passing = state


def fold_pairs(edges: DataFrame) -> DataFrame:
    """(source, target, copies): the edge bag folded into distinct pairs, cached.

    ``edges`` holds (source, target) rows, one per link, or (source, target,
    copies) rows that stand for ``copies`` links each.  Edges with a null end
    are dropped.  A map-side partial aggregate absorbs repeated links.  The
    fold is deterministic as a set, so lost cache blocks are simply recomputed.
    """
    weighted = "copies" in edges.columns
    clean = edges.select("source", "target", *(["copies"] if weighted else [])).where(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )
    copies = F.sum("copies").cast("bigint") if weighted else F.count(F.lit(1))
    folded = clean.groupBy("source", "target").agg(copies.alias("copies")).where("copies > 0")
    return folded.persist(StorageLevel.MEMORY_AND_DISK)


def page_dictionary(pairs: DataFrame) -> DataFrame:
    """(name, out_degree, pairs_out, pairs_in, page): every page with its degrees and a dense 64-bit id.

    ``pairs_out`` and ``pairs_in`` count the rows of ``pairs`` that the page ends.

    Ids from monotonically_increasing_id depend on how rows are laid out, so
    the dictionary is checkpointed at once: no recomputation can renumber it.
    """
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("name"), F.col("copies").alias("o"), F.lit(1).alias("out")),
                F.struct(F.col("target").alias("name"), F.lit(0).cast("bigint").alias("o"), F.lit(0).alias("out")),
            )
        ).alias("e")
    ).select("e.name", "e.o", "e.out")
    return materialize(
        ends.groupBy("name")
        .agg(
            F.sum("o").cast("bigint").alias("out_degree"),
            F.sum("out").alias("pairs_out"),
            F.sum(1 - F.col("out")).alias("pairs_in"),
        )
        .withColumn("page", F.monotonically_increasing_id())
    )


def prepare_graph(
    edges: DataFrame,
    partitions: int | None = None,
    dictionary: DataFrame | None = None,
) -> LinkGraph:
    """Fold an edge bag into the co-partitioned, id-encoded layout the rank passes use.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``, the count each
    pass's aggregate shuffles into; with any other count the page table is
    re-shuffled every pass to meet it.  ``dictionary`` (name, out_degree, page)
    may be given to reuse page ids fixed by an earlier run.
    """
    n = partitions or shuffle_partitions(edges.sparkSession)
    folded = fold_pairs(edges)
    if dictionary is None:
        dictionary = page_dictionary(folded)
    hot = hot_ends(dictionary, n) if "pairs_out" in dictionary.columns else None
    encoded = encode_pairs(folded, dictionary, n, hot)
    graph = layout_graph(encoded, dictionary.select("page", "out_degree"), dictionary.select("page", "name"), n, hot)
    folded.unpersist()
    return graph


def hot_keys(df: DataFrame, key: str, partitions: int, total: int | None = None) -> DataFrame | None:
    """(``key``): the values held by more rows than one partition's fair share; None if there are none.

    There are fewer than ``partitions`` of them by construction, so the frame
    may be broadcast.  Counting is a partial aggregate: no key's rows meet in
    one task.
    """
    total = df.count() if total is None else total
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    hot = materialize(counts.where(F.col("rows") > max(total // max(partitions, 1), 1)).select(key))
    return None if hot.isEmpty() else hot


@dataclass
class HotPages:
    """(name, page) of the pages that end more than one partition's fair share of pairs, by end; None if there are none."""

    sources: DataFrame | None
    targets: DataFrame | None


def hot_ends(dictionary: DataFrame, partitions: int) -> HotPages:
    """The hot pages of the pairs that ``dictionary`` was made from, read from its counts."""
    totals = dictionary.agg(F.sum("pairs_out"), F.max("pairs_out"), F.max("pairs_in")).first()
    fair = max((totals[0] or 0) // max(partitions, 1), 1)
    sources, targets = (
        materialize(dictionary.where(F.col(end) > fair).select("name", "page")) if (most or 0) > fair else None
        for end, most in zip(("pairs_out", "pairs_in"), totals[1:])
    )
    return HotPages(sources, targets)


def split_lookup(df: DataFrame, key: str, lookup: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Inner-join ``lookup`` (one row per ``key``) onto ``df``; ``hot`` keys take a broadcast.

    A hot key's rows stay spread over the tasks that hold them instead of
    meeting in the one task that owns the key in a shuffle join.
    """
    if hot is None:
        return df.join(lookup, key)
    few = F.broadcast(hot)
    spread = df.join(few, key, "left_semi").join(F.broadcast(lookup.join(few, key, "left_semi")), key)
    return df.join(few, key, "left_anti").join(lookup, key).unionByName(spread)


def encode_pairs(
    pairs: DataFrame, dictionary: DataFrame, partitions: int | None = None, hot: HotPages | None = None
) -> DataFrame:
    """(source, target, ...) with pages replaced by their ids from ``dictionary`` (name, page).

    Hot pages (a hub target, a source with a huge fan-out) meet their ids
    through a bounded broadcast.  Where ``hot`` is not given, ``pairs`` is read
    to find them and should be cached or checkpointed.
    """
    src = dictionary.select(F.col("name").alias("source"), F.col("page").alias("src"))
    dst = dictionary.select(F.col("name").alias("target"), F.col("page").alias("dst"))
    rest = [c for c in pairs.columns if c not in ("source", "target")]
    if hot is not None:
        hot_sources, hot_targets = (
            few and few.select(F.col("name").alias(end)) for end, few in (("source", hot.sources), ("target", hot.targets))
        )
    else:
        n, total = partitions or shuffle_partitions(pairs.sparkSession), pairs.count()
        hot_sources, hot_targets = hot_keys(pairs, "source", n, total), hot_keys(pairs, "target", n, total)
    with_both = split_lookup(split_lookup(pairs, "source", src, hot_sources), "target", dst, hot_targets)
    return with_both.select(F.col("src").alias("source"), F.col("dst").alias("target"), *rest)


def layout_graph(
    encoded: DataFrame, pages: DataFrame, names: DataFrame, partitions: int | None = None, ends: HotPages | None = None
) -> LinkGraph:
    """Lay out id-encoded pairs (source, target, copies) and pages (page, out_degree) for the passes.

    Hot sources are found first, so that only the links of the others are ever
    dealt out by source.
    """
    n = partitions or shuffle_partitions(encoded.sparkSession)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    if ends is None:
        hot = hot_keys(encoded, "source", n)
    else:
        hot = ends.sources and ends.sources.select(F.col("page").alias("source"))
    # Filled now: a cache whose plan has not run yet does not report its
    # partitioning, and every pass would re-shuffle the state.  Names are
    # needed once, to decode results, so they are not held in memory.
    pages = lay_out(pages, "page", n)
    if hot is None:
        cold, hot_pairs, hot_pages = lay_out(encoded, "source", n, sort=True), None, None
    else:
        few = F.broadcast(hot)
        cold = lay_out(encoded.join(few, "source", "left_anti"), "source", n, sort=True)
        hot_pairs = lay_out(encoded.join(few, "source", "left_semi"), "target", n)
        hot_pages = hot.withColumnRenamed("source", "page")
    encoded.unpersist()
    return LinkGraph(cold, hot_pairs, hot_pages, pages, names, n, [x for x in (cold, hot_pairs, pages) if x is not None])


def decode(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """Replace page ids by the pages as given.

    The state is already partitioned by page id; only the names move, once.
    """
    return state.join(graph.names, "page").drop("page").withColumnRenamed("name", "page")


def decode_pairs(graph: LinkGraph, pairs: DataFrame) -> DataFrame:
    """Replace the source and target ids of a pair table by the pages as given.

    ``pairs`` should be materialized: it is read to find hot pages, which take
    their names through a bounded broadcast.
    """
    total = pairs.count()
    src = graph.names.select(F.col("page").alias("source"), F.col("name").alias("source_name"))
    dst = graph.names.select(F.col("page").alias("target"), F.col("name").alias("target_name"))
    named = split_lookup(pairs, "source", src, hot_keys(pairs, "source", graph.partitions, total))
    named = split_lookup(named, "target", dst, hot_keys(pairs, "target", graph.partitions, total))
    return (
        named.drop("source", "target")
        .withColumnRenamed("source_name", "source")
        .withColumnRenamed("target_name", "target")
    )


def initial_ranks(graph: LinkGraph) -> DataFrame:
    return graph.pages.select("page", "out_degree", F.lit(1.0).alias("pagerank"))


def pair_shares(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """(source, target, copies, share): each distinct link with rank / out_degree of its source.

    Cold sources meet their rank through the co-partitioned join; hot sources
    through a broadcast of at most ``graph.partitions`` rank rows.
    """
    ranks = state.where(F.col("out_degree") > 0).select(
        F.col("page").alias("source"),
        F.try_divide(F.col("pagerank"), F.col("out_degree")).alias("share"),
    )
    # The state grows with the graph: join it where it lies (co-partitioned,
    # both sides sorted by page) rather than broadcasting it.
    shares = graph.pairs.join(ranks.hint("merge"), "source")
    if graph.hot_pairs is not None:
        hot_ranks = ranks.join(
            F.broadcast(graph.hot_pages.withColumnRenamed("page", "source")), "source", "left_semi"
        )
        shares = shares.unionByName(graph.hot_pairs.join(F.broadcast(hot_ranks), "source"))
    return shares


def _inflow(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """(target, inflow): summed rank / out_degree over every edge entering the target."""
    return (
        pair_shares(graph, state)
        .groupBy("target")
        .agg(F.sum(F.col("copies") * F.col("share")).alias("inflow"))
    )


def _damped(inflow: str, damping: float, missing_inflow: float):
    filled = F.coalesce(F.col(inflow), F.lit(float(missing_inflow)))
    return F.greatest(F.lit(1.0 - damping) + F.lit(float(damping)) * filled, F.lit(0.0))


def rank_pass(
    graph: LinkGraph, state: DataFrame, damping: float, missing_inflow: float, keep_previous: bool = False
) -> DataFrame:
    """One pass: (page, out_degree, pagerank) -> the next (page, out_degree, pagerank).

    With ``keep_previous`` the sums are joined onto ``state`` itself and the
    old rank is kept as ``previous``; ``state`` must then be materialized, as
    it is read twice.
    """
    inflow = _inflow(graph, state)
    base = state if keep_previous else graph.pages
    joined = base.join(inflow, base.page == inflow.target, "left")
    cols = [F.col("page"), F.col("out_degree")]
    if keep_previous:
        cols.append(F.col("pagerank").alias("previous"))
    cols.append(_damped("inflow", damping, missing_inflow).alias("pagerank"))
    return joined.select(*cols)


def chained_pass(graph: LinkGraph, state: DataFrame, damping: float, missing_inflow: float) -> DataFrame:
    """A pass that others follow before its state is written.

    With hot sources the next pass reads the state twice, so a chain of lazy
    passes would double its plan at every step.  There the state is checkpointed.
    """
    state = rank_pass(graph, state, damping, missing_inflow)
    if graph.hot_pairs is not None:
        state = materialize_partitioned(state, "page", graph.partitions)
        graph.pass_on(state)
    return state


def run_passes(
    graph: LinkGraph,
    iterations: int,
    damping: float = DEFAULT_DAMPING,
    missing_inflow: float = 0.0,
    checkpoint_interval: int = 5,
    decoded: bool = True,
    cache_interval: int = 5,
) -> DataFrame:
    """Run ``iterations`` passes from rank 1.0; the result is checkpointed.

    Every ``cache_interval`` passes the state is cached (partitioned by page)
    so later passes plan against a shallow tree; every ``checkpoint_interval``
    passes it is also written to the checkpoint folder, which bounds lineage.
    The result holds the pages as given, or their ids with ``decoded=False``.
    """
    validate_parameters(iterations, damping, missing_inflow)
    state = initial_ranks(graph)
    previous = None
    for k in range(1, iterations + 1):
        if k == iterations:
            state = rank_pass(graph, state, damping, missing_inflow)
            break
        state = chained_pass(graph, state, damping, missing_inflow)
        if graph.hot_pairs is not None:
            continue
        if k % max(checkpoint_interval, 1) == 0:
            state = materialize_partitioned(state, "page", graph.partitions)
        elif k % max(cache_interval, 1) == 0:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
            state.count()
        else:
            continue
        if previous is not None:
            previous.unpersist()
        previous = state
    final = decode(graph, state) if decoded else state
    out = materialize(final.select("page", "out_degree", "pagerank"))
    if previous is not None:
        previous.unpersist()
    return out


def pagerank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    missing_inflow: float = 0.0,
    checkpoint_interval: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """(page, out_degree, pagerank) for every page of the edge bag.

    ``missing_inflow`` is the inflow a page without in-links receives: 0 gives
    it rank 1 - d, 1 keeps it at 1.0.  The returned frame is checkpointed, so
    it stays valid after the working caches are released.
    """
    validate_parameters(iterations, damping, missing_inflow)
    graph = prepare_graph(edges, partitions)
    try:
        return run_passes(graph, iterations, damping, missing_inflow, checkpoint_interval)
    finally:
        graph.release()


def pagerank_trace(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    missing_inflow: float = 0.0,
) -> DataFrame:
    """(iteration, total_rank, max_rank, l1_change) for passes 0..iterations.

    Each pass's state is checkpointed; the per-pass figures are one-row
    aggregates over those checkpoints, stacked lazily.
    """
    validate_parameters(iterations, damping, missing_inflow)
    graph = prepare_graph(edges)
    try:
        state = initial_ranks(graph).withColumn("previous", F.lit(None).cast("double"))
        rows = [_trace_row(state, 0)]
        for k in range(1, iterations + 1):
            moved = rank_pass(graph, state.drop("previous"), damping, missing_inflow, keep_previous=True)
            state = materialize_partitioned(moved, "page", graph.partitions)
            graph.held.append(state)
            rows.append(_trace_row(state, k))
    finally:
        graph.release()
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _trace_row(state: DataFrame, k: int) -> DataFrame:
    return state.agg(
        F.lit(k).cast("int").alias("iteration"),
        F.sum("pagerank").alias("total_rank"),
        F.max("pagerank").alias("max_rank"),
        F.sum(F.abs(F.col("pagerank") - F.col("previous"))).alias("l1_change"),
    )


def pagerank_to_tolerance(
    edges: DataFrame,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
    damping: float = DEFAULT_DAMPING,
    missing_inflow: float = 0.0,
) -> DataFrame:
    """Passes until no rank moves by more than ``tolerance`` (or ``max_iterations``).

    Output (page, out_degree, pagerank, passes).  One scalar per pass (the
    largest change) comes back to the driver to decide whether to go on.
    """
    validate_parameters(max_iterations, damping, missing_inflow)
    if tolerance < 0:
        raise ValueError(f"tolerance must be non-negative, got {tolerance!r}")
    graph = prepare_graph(edges)
    try:
        state = initial_ranks(graph)
        passes = 0
        while passes < max_iterations:
            moved = rank_pass(graph, state, damping, missing_inflow, keep_previous=True)
            state = materialize_partitioned(moved, "page", graph.partitions)
            graph.held.append(state)
            passes += 1
            change = state.agg(F.max(F.abs(F.col("pagerank") - F.col("previous")))).first()[0]
            state = state.drop("previous")
            if change is None or change <= tolerance:
                break
        out = materialize(decode(graph, state).select("page", "out_degree", "pagerank"))
    finally:
        graph.release()
    return out.withColumn("passes", F.lit(passes).cast("int"))


def rank_inflow_by_source(
    edges: DataFrame, iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """(source, target, copies, contribution): rank each distinct link passes on under final ranks."""
    validate_parameters(iterations, damping)
    graph = prepare_graph(edges)
    try:
        ranks = run_passes(graph, iterations, damping, decoded=False)
        shares = materialize(
            pair_shares(graph, ranks).select(
                "source", "target", "copies", (F.col("copies") * F.col("share")).alias("contribution")
            )
        )
        out = materialize(decode_pairs(graph, shares).select("source", "target", "copies", "contribution"))
    finally:
        graph.release()
    return out
