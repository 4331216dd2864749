"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target size; target over size is the number of copies each
of its documents should take, a whole part and a fraction.  Fractions are
rounded by the pivotal method: two documents meet, and expected words move from
one to the other until one of them is settled at no or one more copy.  The sum
of words stays what it was.  Documents meet in small groups, longest first, and
the one that is left unsettled goes on to the next level of a reduction tree
with a fixed fan-in.  The last one of a source is settled by lot.  It may be long,
so the words that this puts the source off its target are passed on to shorter
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import WORD_SPACE, stored

GROUP_ROWS = 64
#: Parts of a source that are settled anew as a whole to make up for a long document.
PARTS = 4096

#: Two documents meet. ``mass`` is the expected number of extra words of each,
#: ``gain`` what the open one could take from the other and ``loss`` what it could give.
#: Words move one way or the other, with the odds that leave both expectations as they were.
_MEET = """
aggregate(
  items,
  struct(cast(null as struct<{item}>) as open, cast(0 as double) as mass,
         cast(array() as array<struct<item: struct<{item}>, extra: int>>) as settled),
  (state, x) -> case
    when state.open is null then struct(x as open, x.mass as mass, state.settled as settled)
    when state.mass <= 1e-6 or state.mass >= state.open.size - 1e-6 then struct(
      x as open, x.mass as mass,
      array_append(state.settled, struct(state.open as item, if(state.mass <= 1e-6, 0, 1) as extra)) as settled)
    when x.draw * (least(state.open.size - state.mass, x.mass) + least(state.mass, x.size - x.mass))
         < least(state.mass, x.size - x.mass) then
      if(state.open.size - state.mass <= x.mass,
         struct(x as open, x.mass - (state.open.size - state.mass) as mass,
                array_append(state.settled, struct(state.open as item, 1 as extra)) as settled),
         struct(state.open as open, state.mass + x.mass as mass,
                array_append(state.settled, struct(x as item, 0 as extra)) as settled))
    else
      if(state.mass <= x.size - x.mass,
         struct(x as open, x.mass + state.mass as mass,
                array_append(state.settled, struct(state.open as item, 0 as extra)) as settled),
         struct(state.open as open, state.mass - (x.size - x.mass) as mass,
                array_append(state.settled, struct(x as item, 1 as extra)) as settled))
    end)
"""
_ITEM = "size: bigint, draw: double, key: bigint, doc_id: bigint, mass: double"


def word_count(text):
    """Words of a text, a word being a run of anything but space and U+0009 to U+000D; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, WORD_SPACE))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of every source.

    Sources take the weights in turn, in code-point order, null last.  Targets
    share the total size by weight, but none passes ``most`` times its source's
    size; what is over is shared again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = stored(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("weight", turn),
        "sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * most
    unit = 0.0
    while True:
        # Those at their limit for this unit leave the rest to the others.
        limited = F.col("weight") * F.lit(unit) >= cap
        fixed, shares = sources.agg(
            F.sum(F.when(limited, cap).otherwise(0)), F.sum(F.when(limited, 0).otherwise(F.col("weight")))
        ).first()
        new = (total - fixed) / shares if shares else unit
        if new <= unit:
            break
        unit = new
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(unit), cap).cast("double"))


def _on_target(mixed: DataFrame) -> DataFrame:
    """``mixed`` after short documents have made up for what each source is off its target.

    Documents of at most a sixteenth of the gap take one copy more, or give up
    their extra one, part by part in hash order while the gap lasts.
    """
    gaps = mixed.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    part = F.pmod(F.xxhash64("doc_id", "key", F.lit("part")), F.lit(PARTS)).alias("part")
    mixed = mixed.select("*", part)
    movable = (F.col("size") * 16 <= F.abs("gap")) & (F.col("extra") == F.when(F.col("gap") > 0, 0).otherwise(1))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    moved = (
        mixed.groupBy("source", "part", "extra", "size")
        .agg(F.sum("size").alias("words"))
        .join(gaps.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where(movable)
        .groupBy("source", "part", "gap")
        .agg(F.sum("words").alias("words"))
        .withColumn("so_far", so_far)
        .where(F.col("so_far") <= F.abs("gap"))
        .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "gap")
    )
    change = F.when(movable, F.signum("gap").cast("int")).otherwise(0)
    return mixed.join(moved, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left").withColumn(
        "copies", F.col("copies") + F.coalesce(change, F.lit(0))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Copies every document takes in the mix: doc_id, key, size, source_size, target, copies.

    Null texts have size 0 and are never taken.  ``key`` is the hash of the
    text; rows equal in id, source and text are settled together and take the
    same number of copies.  Equal inputs give equal results in every run.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("key")
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "key", "size", "source_size", "target", sizes["source"], "documents", rate.alias("rate")
    )
    fraction = F.col("rate") - F.floor("rate")
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    open_items = (
        placed.where((F.col("size") > 0) & (fraction > 1e-9) & (fraction < 1 - 1e-9))
        .select("source", groups.alias("groups"), "doc_id", "key", "size", (fraction * F.col("size")).alias("mass"))
        .dropDuplicates(["source", "doc_id", "key"])
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled, level = [], 0
    item = f"struct(size, (xxhash64(doc_id, key, {{draw}}) & 9007199254740991) / 9007199254740992D as draw, key, doc_id, mass)"
    while True:
        met = stored(
            open_items.groupBy("source", "groups", F.pmod(F.xxhash64("doc_id", "key", F.lit(level)), F.col("groups")).alias("group"))
            .agg(F.sort_array(F.collect_list(F.expr(item.format(draw=1000 * seed + level))), asc=False).alias("items"))
            .select("source", "groups", F.expr(_MEET.format(item=_ITEM)).alias("end")),
            "mixing-level",
        )
        settled.append(met.select("source", F.explode("end.settled").alias("x")).select("source", "x.item.doc_id", "x.item.key", "x.extra"))
        left = met.select("source", "groups", "end.open.doc_id", "end.open.key", "end.open.size", "end.open.draw", "end.mass")
        if largest <= GROUP_ROWS:
            break
        largest = -(-largest // GROUP_ROWS)
        level += 1
        open_items = left.withColumn("groups", F.ceil(F.col("groups") / GROUP_ROWS)).drop("draw")
    settled.append(left.select("source", "doc_id", "key", (F.col("draw") * F.col("size") < F.col("mass")).cast("int").alias("extra")))
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.unionByName(part)
    whole = F.when(F.col("rate") - F.floor("rate") >= 1 - 1e-9, F.ceil("rate")).otherwise(F.floor("rate"))
    same = (
        placed["doc_id"].eqNullSafe(extra["doc_id"]) & (placed["key"] == extra["key"]) & placed["source"].eqNullSafe(extra["source"])
    )
    copies = F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    mixed = placed.join(extra, same, "left").select(
        placed["doc_id"], placed["key"], placed["source"], "size", "source_size", "target", "extra", copies.alias("copies")
    )
    return _on_target(stored(mixed, "mixed")).select("doc_id", "key", "size", "source_size", "target", "copies")
