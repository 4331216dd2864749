"""Helpers shared by the corpus operators: table reading and materialised steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import work_folder

#: White space as the word-counting rules define it: space and U+0009 to U+000D.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until none of ``columns`` has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, and
    values that depend on task layout stay the same for every later reader.
    """
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the folder written, for steps that ``discard`` it again."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored_at`` wrote in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
