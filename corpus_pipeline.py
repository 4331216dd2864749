"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  It is
written as Parquet and read back as the next stage's ``docs``; ``folder`` holds
the tables that a stage needs besides.  All stages but the last return the
columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.line_runs import without_repeated_runs
from linkrank.llm.mixing import mix_sources, word_count
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.packing import pack_sequences, tokenized_pieces
from linkrank.llm.queries import tokenizer_file
from linkrank.llm.tables import read_table, stored
from linkrank.llm.toxicity import score_toxicity, train_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row, so that no column can clash with those a stage adds."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(_packed(docs), model).where("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those that were nothing else go."""
    changed = F.col("removed_lines") > 0
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return (
        without_repeated_runs(_packed(docs))
        .where(~changed | (word_count(F.col("text")) > 0))
        .select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity from 0.8."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or up to three times."""
    copies = (
        mix_sources(docs)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("mixed_id"), "key")
        .agg(F.max("copies").alias("copies"))
    )
    rows = _packed(docs)
    same = rows["doc_id"].eqNullSafe(copies["mixed_id"]) & (F.xxhash64(rows["text"]) == copies["key"])
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of the mixed documents lies in training sequences of 4096 tokens."""
    return pack_sequences(tokenized_pieces(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
