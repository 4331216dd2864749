"""Near-duplicate documents by min-max hashing.

Every document's set of word shingles gets a signature that keeps both the
smallest and the largest value under each hash, so each hash is evaluated once
for two entries.  Signatures are cut into bands; documents that agree in a
band are candidates, and every link is confirmed on the full shingle sets.

A band may hold any number of documents.  Every round compares all of them with
one, first the smallest id, then others of about their size, until a round finds
no link.  This connects large groups at a cost linear in the size of a band.  What could still link then is found by prefix
filtering: two sets that reach the similarity share one of their rarest shingles,
so only such pairs between components are compared.  No pair is compared twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.operators.components import connected_components
from linkrank.operators.pagerank import hot_keys, split_lookup
from linkrank.session import shuffle_partitions

BANDS, BAND_ROWS = 20, 6
#: Counters that estimate how many documents hold a shingle.
SLOTS = 1 << 18
#: Shingles hashed at a time; bounds memory for very long texts.
BLOCK = 32_768

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        shingles = _mixed(shingles * _MIX + hashes[i : len(hashes) - size + 1 + i])
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """Hash of each band of the min-max signature."""
    lows = np.full(len(_HASHES), np.iinfo(np.uint64).max, dtype=np.uint64)
    highs = np.zeros(len(_HASHES), dtype=np.uint64)
    for start in range(0, len(shingles), BLOCK):
        values = shingles[start : start + BLOCK, None] * _HASHES
        np.minimum(lows, values.min(axis=0), out=lows)
        np.maximum(highs, values.max(axis=0), out=highs)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in np.concatenate((lows, highs)).reshape(BAND_ROWS, BANDS):
        bands = _mixed(bands * _MIX + row)
    return bands


def _signatures(size: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, size)
                bands = min_max_bands(found).view(np.int64) if len(found) else np.empty(0, np.int64)
                total = int(found.sum(dtype=np.uint64)) if len(found) else 0
                spread = int(np.bitwise_xor.reduce(_mixed(found * _MIX))) if len(found) else 0
                rows.append((doc_id, len(found), total - 2**63, spread - 2**63, bands))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_sum", "set_xor", "bands"])
            yield out.astype({"doc_id": "Int64"})

    return sign


def _confirmed(size: int, percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            keep = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if a not in known:
                    known = {a: shingle_set(text_a, size)}
                left, right = known[a], shingle_set(text_b, size)
                merged = np.sort(np.concatenate((left, right)))
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return confirm


def _pairs(bands: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document of a band with one other of about its size, outside its component.

    The other is the smallest id first, then a new one each turn.  Sets whose
    sizes alone rule out a link are not paired.
    """
    size_class = F.floor(F.log(F.col("n_shingles")) / math.log(100 / min(percent, 99)) / 2 + turn % 2 / 2) if turn else F.lit(0)
    bands = bands.withColumn("class", size_class)
    order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
    centre = bands.groupBy("band", "class").agg(F.min(F.struct(order.alias("order"), "node", "component", "n_shingles")).alias("centre"))
    sizes = F.col("n_shingles"), F.col("centre.n_shingles")
    return (
        bands.join(centre, ["band", "class"])
        .where((F.col("component") != F.col("centre.component")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
    )


def _shingle_counts(size: int):
    """``slot`` and ``n``: shingles of a task's documents, counted by the first bits of their hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _slots(shingle_set(text, size)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used, "n": counts[used]})

    return count


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _rarest(size: int, percent: int, counts: np.ndarray):
    """The shingles of which two sets must share one to reach the similarity, with their place in the order by rarity."""

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, firsts = [], []
            for text in batch["text"]:
                found = shingle_set(text, size)
                needed = -(-percent * len(found) // 100)
                sets.append(len(found))
                firsts.append(found[np.lexsort((found, counts[_slots(found)]))[: len(found) - needed + 1]])
            lengths = [len(first) for first in firsts]
            yield pd.DataFrame(
                {
                    "node": np.repeat(batch["doc_id"].to_numpy(), lengths),
                    "n_shingles": np.repeat(sets, lengths),
                    "shingle": np.concatenate([np.empty(0, np.uint64), *firsts]).view(np.int64),
                    "place": np.concatenate([np.empty(0, np.int64), *map(np.arange, lengths)]),
                }
            )

    return rarest


def _remaining_pairs(bands: DataFrame, members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Every pair of different components that may still reach the similarity.

    Documents take part if they share a band with another component.  For all of
    them one order of shingles holds, rare ones first.  If the first shingle that two
    sets share stands too far back in either, the rest can't make up for it.
    """
    open_bands = bands.join(members, "node").groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    nodes = bands.join(open_bands.select("band"), "band").select(F.col("node").alias("doc_id")).distinct()
    texts = stored(texts.join(nodes, "doc_id"), "unconnected-texts")
    counts = np.zeros(SLOTS, dtype=np.int64)
    found = texts.mapInPandas(_shingle_counts(size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    rare = texts.mapInPandas(_rarest(size, percent, counts), "node long, n_shingles long, shingle long, place long")
    shared = F.col("shingle")
    rare = stored(rare.join(members, "node"), "rarest-shingles")
    several = rare.groupBy(shared).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("shingle")
    rare = stored(rare.join(several, "shingle"), "shared-rarest-shingles")
    enough = f"""x.shingle = y.shingle and x.component < y.component and {100 + percent}
        * (1 + least(x.n_shingles - 1 - x.place, y.n_shingles - 1 - y.place)) >= {percent} * (x.n_shingles + y.n_shingles)"""
    return (
        rare.alias("x").join(rare.alias("y"), F.expr(enough)).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    )


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (node, component) after the links (a, b) between nodes have joined their components."""
    n = shuffle_partitions(members.sparkSession)
    ends = links.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    moved = connected_components(ends).toDF("component", "to").where("component <> to")
    hot = hot_keys(members, "component", n)
    kept = members.select("component").distinct().join(moved, "component", "left").select("component", F.coalesce("to", "component").alias("to"))
    return stored(split_lookup(members, "component", kept, hot).select("node", F.col("to").alias("component")), "members")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if ``100 * |A and B| >= percent * |A or B|`` for their
    shingle sets.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that bears it.  Texts without words have no
    shingles and no links.  Rows sharing a ``doc_id`` are one node; a null id
    links to nothing and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.mapInPandas(_signatures(shingle_words), _SIGNATURE), "signatures")
    usable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Documents with equal sets are one class; only its smallest id is compared.
    usable = usable.select("doc_id", F.struct("n_shingles", "set_sum", "set_xor").alias("same"), "bands")
    classes = stored(usable.groupBy("same").agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands")), "classes")
    n = shuffle_partitions(docs.sparkSession)
    own = usable.select("same", "doc_id")
    own = stored(split_lookup(own, "same", classes.select("same", "node"), hot_keys(own, "same", n)).select("doc_id", "node").distinct(), "class-members")
    exploded = classes.select("node", "same.n_shingles", F.explode("bands").alias("band"))
    shared = exploded.groupBy("band").count().where("count > 1").select("band")
    bands = stored(exploded.join(shared, "band"), "bands")
    # Texts of compared documents only; of rows sharing an id, each text stands for its own set.
    compared = stored(
        docs.join(bands.select(F.col("node").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"]), "compared-texts"
    )
    members = stored(classes.select("node", F.col("node").alias("component")).distinct(), "members")
    # An id with several texts joins what these belong to.
    several = own.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    several = stored(own.join(several.select("doc_id", "a"), "doc_id").select("a", F.col("node").alias("b")), "ids-with-several-texts")
    if not several.isEmpty():
        members = _merged(members, several)
    tried = None
    turn, last = 0, False
    while True:
        if last:
            pairs = _remaining_pairs(bands, members, compared, shingle_words, percent)
        else:
            pairs = _pairs(stored(bands.join(members, "node"), "labelled-bands"), turn, percent)
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        tried = pairs if tried is None else tried.union(pairs)
        texts = (
            pairs.join(compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        )
        found = stored(texts.mapInPandas(_confirmed(shingle_words, percent), "a long, b long"), "near-links")
        none = found.isEmpty()
        if not none:
            members = _merged(members, found)
        if last:
            break
        last = none and turn > 1
        turn += 1
    components = split_lookup(own, "node", members, hot_keys(own, "node", n)).select("doc_id", "component").distinct()
    component = F.coalesce("component", "doc_id")
    return signed.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
