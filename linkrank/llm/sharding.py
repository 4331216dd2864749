"""Shards of bounded size by extendible hashing.

A shard is a prefix of the hash bits.  The directory starts with as many bits
as the total size asks for; only shards over the limit are split on another
bit, again and again, until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

#: Bits of the key's hash; further bits number rows that share a key.
KEY_BITS = 64


def assign_shards(docs: DataFrame, limit_bytes: int) -> DataFrame:
    """``doc_id``, ``bytes`` (UTF-8 size of the text), ``shard`` (its hash prefix) and ``depth`` (bits) per row.

    No shard holds more than ``limit_bytes`` of text.  A document over the
    limit by itself gets a shard of its own.  Null texts count as empty.  Rows
    that share a ``doc_id`` stay together while they fit; where they do not,
    their shard is split on bits of a row number instead.
    """
    bits = [F.lpad(F.bin(F.xxhash64(c)), 64, "0") for c in ("doc_id", "row")]
    rows = stored(
        docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "bytes", F.concat(*bits).alias("bits")),
        "shard-keys",
    )
    alone = F.col("bytes") > limit_bytes
    total = rows.where(~alone).agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.ceil(math.log2(max(total, 1) / limit_bytes)))
    active = rows.where(~alone).withColumn("depth", F.lit(start))
    placed = rows.where(alone).withColumn("depth", F.lit(2 * KEY_BITS))
    while True:
        active = active.withColumn("shard", F.substring(F.col("bits"), F.lit(1), F.col("depth")))
        key = F.substring("bits", 1, KEY_BITS)
        full = stored(
            active.groupBy("shard", "depth")
            .agg(F.sum("bytes").alias("held"), (F.min(key) == F.max(key)).alias("one_key"))
            .where(F.col("held") > limit_bytes)
            .select("shard", "depth", F.when(F.col("one_key") & (F.col("depth") < KEY_BITS), KEY_BITS).otherwise(F.col("depth")).alias("shared")),
            "full-shards",
        )
        if full.isEmpty():
            break
        placed = placed.unionByName(active.join(full, ["shard", "depth"], "left_anti").drop("shard"))
        active = active.join(full, ["shard", "depth"]).select("doc_id", "bytes", "bits", (F.col("shared") + 1).alias("depth"))
    return placed.unionByName(active.drop("shard")).select(
        "doc_id", "bytes", F.substring(F.col("bits"), F.lit(1), F.col("depth")).alias("shard"), "depth"
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents as one folder of Parquet files per shard; ``doc_id`` must be unique."""
    placed = docs.join(shards.select("doc_id", "shard"), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
