"""Corpus jobs of ``(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.clustering import cluster_vectors, integer_vectors, per_cluster, with_inertia
from linkrank.llm.embedding_duplicates import embedding_duplicates
from linkrank.llm.html_text import extract_texts
from linkrank.llm.line_runs import without_repeated_runs
from linkrank.llm.middle_filling import fill_in_middle, restored_text
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.packing import pack_sequences, tokenized_pieces
from linkrank.llm.quality import judge_quality, log_ratios
from linkrank.llm.sharding import assign_shards
from linkrank.llm.tables import read_table
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from linkrank.llm.vector_search import exact_top_k, quantized

#: Tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


#: Text bytes in one shard of the training corpus.
SHARD_BYTES = 64 * 1024 * 1024


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all other vectors, of every vector whose id is divisible by 50."""
    vectors = quantized(read_table(spark, folder, "embeddings"))
    return exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 4096 tokens."""
    return pack_sequences(tokenized_pieces(read_table(spark, folder, "documents"), tokenizer_file()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_texts(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none over 64 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text faults and verdict of every document, against documents labelled as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return judge_quality(docs, log_ratios(docs, trusted)).drop("text")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier run of ten words or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_runs(docs)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles agree to 85 per cent."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def middle_filling_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle sample and of the text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    restored = restored_text(F.col("sample"), F.col("form"))
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("sample").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components after five rounds from 40 centroids, with inertia and centroid checksums."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), width=64)
    assigned, centroids = cluster_vectors(vectors, width=64, clusters=40, rounds=5)
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return with_inertia(assigned).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", per_cluster(F.col("cluster"), checksums or [""]).alias("centroid_sha256")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label whose cosine is 0.93 or more."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)
