"""Delete later copies of repeated line runs, found with a suffix array over line ids.

The corpus is read as sequences of line ids.  Prefix doubling ranks the
suffixes: the rank of a run of 2k lines comes from the ranks of its two halves,
so after a few rounds equal ranks mean equal runs, and a suffix array interval
with a common prefix is a group of copies.  Runs that occur once drop out at
every round.  A run counts from ``min_words`` words on.  As every line has a
word, doubling can stop at ``min_words`` lines, and any shorter length is covered
by two overlapping runs whose length is a power of two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.mixing import word_count
from linkrank.llm.tables import stored

MIN_WORDS = 10

_DOC = ["doc_id", "key"]


def _ranked(groups: DataFrame, *order: str) -> DataFrame:
    """Give every group a number that follows the order of its columns."""
    return stored(groups.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()), "run-ranks")


def _doubled(level: DataFrame, width: int) -> DataFrame:
    """Ranks of runs of ``2 * width`` lines from those of ``width`` lines; unique runs are left out."""
    ahead = Window.partitionBy(*_DOC).orderBy("pos").rangeBetween(width, width)
    halves = stored(
        level.withColumn("second", F.max("rank").over(ahead)).where(F.col("second").isNotNull()).withColumnRenamed("rank", "first"),
        "run-halves",
    )
    groups = halves.groupBy("first", "second").count().where("count > 1").drop("count")
    return stored(halves.join(_ranked(groups, "first", "second"), ["first", "second"]).select(*_DOC, "pos", "rank"), "runs")


def _lines_needed(words: Column, min_words: int) -> Column:
    """How many of the first entries of ``words`` add up to ``min_words``; null if all fall short."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("lines"))
    return F.aggregate(
        words,
        start,
        lambda s, w: F.when(s["sum"] >= min_words, s).otherwise(
            F.struct((s["sum"] + w).alias("sum"), (s["lines"] + 1).alias("lines"))
        ),
        lambda s: F.when(s["sum"] >= min_words, s["lines"]),
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines in later copies of repeated runs: doc_id, key (hash of the text) and ``removed``.

    ``removed`` numbers the document's lines that hold a word, from 0.
    """
    text_lines = F.filter(F.split("text", "\n"), lambda line: word_count(line) > 0)
    words = F.col("words")
    lines = stored(
        docs.where(F.col("text").isNotNull())
        .select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64("text").alias("key"), text_lines.alias("lines"))
        .withColumn("words", F.transform("lines", word_count))
        .select(*_DOC, "words", F.posexplode(F.transform("lines", lambda line: F.xxhash64(line))).alias("pos", "line"))
        .select(
            *_DOC,
            "pos",
            "line",
            _lines_needed(F.slice(words, F.col("pos") + 1, min_words), min_words).alias("after"),
            _lines_needed(
                F.reverse(F.slice(words, F.greatest(F.col("pos") - min_words + 2, F.lit(1)), F.least(F.col("pos") + 1, F.lit(min_words)))),
                min_words,
            ).alias("before"),
        ),
        "lines",
    )
    common = _ranked(lines.groupBy("line").count().where("count > 1").drop("count"), "line")
    starts = stored(lines.join(common, "line").drop("line"), "repeated-lines")
    level, width = starts.select(*_DOC, "pos", "rank"), 1
    levels = level.withColumn("width", F.lit(1))
    while 2 * width <= min_words:
        level = _doubled(level, width)
        width *= 2
        levels = levels.unionByName(level.withColumn("width", F.lit(width)))

    # The shortest runs with enough words that start, or end, at a repeated line.
    runs = (
        starts.select(*_DOC, "pos", F.col("after").alias("lines"))
        .union(starts.select(*_DOC, F.col("pos") - F.col("before") + 1, "before"))
        .where(F.col("lines").isNotNull())
        .distinct()
        .withColumn("width", F.expr("shiftleft(1, cast(floor(log2(lines)) as int))"))
    )
    head = levels.withColumnRenamed("rank", "head")
    tail = levels.select(*_DOC, F.col("pos").alias("tail_pos"), "width", F.col("rank").alias("tail"))
    named = stored(
        runs.join(head, [*_DOC, "pos", "width"])
        .withColumn("tail_pos", F.col("pos") + F.col("lines") - F.col("width"))
        .join(tail, [*_DOC, "tail_pos", "width"])
        .select(*_DOC, "pos", "lines", "head", "tail"),
        "named-runs",
    )
    place = F.struct(*_DOC, "pos")
    # Equal lines in a row make runs that overlap their own first copy; these are not copies of it.
    overlapping = (F.struct(*_DOC) == F.struct("first.doc_id", "first.key")) & (F.col("pos") < F.col("first.pos") + F.col("lines"))
    first = named.groupBy("lines", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return (
        named.join(first, ["lines", "head", "tail"])
        .where((place > F.col("first")) & ~overlapping)
        .select(*_DOC, F.explode(F.sequence("pos", F.col("pos") + F.col("lines") - 1)).alias("line"))
        .groupBy(*_DOC)
        .agg(F.collect_set("line").alias("removed"))
    )


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents less the lines of later copies, with ``removed_lines``, their number.

    Of equal runs of lines with ``min_words`` words or more in all, the first
    stays, by doc_id and place; copies inside one document count too, unless they
    overlap the first.  Lines
    without words neither break a run nor go.  Null texts stay null.  Rows equal
    in id and text count as one document, so neither loses lines to the other.
    All columns are kept.
    """
    removed = repeated_lines(docs, min_words)
    same = (F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63))) == removed["doc_id"]) & (
        F.xxhash64(docs["text"]) == removed["key"]
    )
    numbered = F.filter(
        F.transform(F.split(docs["text"], "\n"), lambda line, i: F.when(word_count(line) > 0, i)), lambda i: i.isNotNull()
    )
    kept = F.array_except(
        F.sequence(F.lit(0), F.size(F.split(docs["text"], "\n")) - 1),
        F.transform(F.array(numbered), lambda places: F.transform(removed["removed"], lambda r: F.get(places, r)))[0],
    )
    rest = F.transform(
        F.array(F.split(docs["text"], "\n")), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )[0]
    text = F.when(removed["removed"].isNull(), docs["text"]).otherwise(rest)
    return docs.join(removed, same, "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"),
    )
