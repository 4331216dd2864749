"""Quality rules: countable text faults, and a likelihood ratio against a trusted target.

The ratio compares two multinomials over hashed words and word pairs: one
counted over trusted documents, one over the whole corpus.  A document's score
is its mean log ratio per n-gram, so length does not matter, and one threshold
decides every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16_384
#: Occurrences added to both counts of a bucket; rare n-grams stay near a ratio of 1.
PRIOR_COUNT = 10
#: Documents whose mean log ratio is below this are dropped.
THRESHOLD = -0.08
#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOL = "[#*$%&|<>]"


def _spaced(text: Column) -> Column:
    """The text with every white-space character turned into a space; empty for null."""
    spaced = F.coalesce(text, F.lit(""))
    for character in _SPACES[1:]:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return spaced


def _words(spaced: Column) -> Column:
    """Hash of every word; what lies between two neighbouring spaces is no word."""
    return F.array_remove(F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _pairs() -> Column:
    """Hash of every word of ``words`` with the one after it; the last word's has none."""
    return _zipped(F.col("words"), F.col("words"), 1)


def _zipped(hashes: Column, others: Column, ahead: int) -> Column:
    """Each hash mixed with the one ``ahead`` places further on in ``others``."""
    return F.zip_with(hashes, F.slice(others, ahead + 1, F.greatest(F.size(others), F.lit(1))), lambda x, y: F.xxhash64(x, y))


def _windows() -> Column:
    """Hash of every window of five words: two pairs and a word."""
    fours = _zipped(F.col("pairs"), F.col("pairs"), 2)
    return F.slice(_zipped(fours, F.col("words"), WINDOW - 1), 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words covered by repeated windows: equal windows become neighbours when sorted with their places."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.transform(
        F.array(placed),
        lambda p: F.sort_array(
            F.transform(
                F.filter(p, lambda x, k: (F.get(p, k - 1)["w"] == x["w"]) | (F.get(p, k + 1)["w"] == x["w"])),
                lambda x: x["i"],
            )
        ),
    )[0]
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        repeated,
        start,
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def text_faults(docs: DataFrame, keep_hashes: bool = False) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to documents.

    Words are runs of anything but space and U+0009 to U+000D; a null text has
    none.  ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts words inside 5-word windows that the text holds
    at least twice, the first time included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    hashed = docs.withColumn("spaced", _spaced(F.col("text"))).withColumn("words", _words(F.col("spaced"))).withColumn("pairs", _pairs())
    counted = hashed.withColumn("windows", _windows()).withColumn("lines", lines)
    return counted.select(
        *docs.columns,
        *["words", "pairs"] * keep_hashes,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
        .otherwise(_covered(F.col("windows")))
        .cast("long")
        .alias("n_repeat_words"),
    )


def _bucket(ngram: Column) -> Column:
    """Bucket of a word or a pair of words, from its hash."""
    return ngram.bitwiseAND(F.lit(BUCKETS - 1).cast("long"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, log of its share in trusted documents over its share in all documents.

    ``trusted`` holds the ``doc_id`` of trusted documents.  Without any, all
    ratios are 0.
    """
    # One join strategy at every size: trusted ids grow with the corpus.
    marked = docs.select("doc_id", "text").hint("merge").join(
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)), "doc_id", "left"
    )
    counts = (
        marked.select("trusted", _words(_spaced(F.col("text"))).alias("words"))
        .select("trusted", F.explode(F.concat("words", _pairs())).alias("ngram"))
        .select("trusted", _bucket(F.col("ngram")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
        .collect()
    )
    found = {r["bucket"]: (r["all"], r["trusted"]) for r in counts}
    everything, target = (sum(c[k] for c in found.values()) for k in (0, 1))
    if not target:
        return [0.0] * BUCKETS
    ratios = []
    for bucket in range(BUCKETS):
        n, t = found.get(bucket, (0, 0))
        ratios.append(math.log((t + PRIOR_COUNT) / (n * target / everything + PRIOR_COUNT)))
    return ratios


def judge_quality(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add the text faults, ``score``, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: under ten words, or over a fifth of the words repeated.
    The rest is kept from a mean log ratio of ``threshold``.
    """
    table = F.from_json(F.lit("[" + ",".join(f"{r:.6g}" for r in ratios) + "]"), "array<double>")
    judged = text_faults(docs, keep_hashes=True)

    def total(ngrams: str) -> Column:
        return F.aggregate(ngrams, F.lit(0.0), lambda s, x: s + table[_bucket(x)])

    score = (total("words") + total("pairs")) / F.greatest(2 * F.size("words"), F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        judged.withColumn("score", score)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("words", "pairs")
    )
