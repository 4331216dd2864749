"""From raw dump lines to links.

Three readings of a line exist, one per ranking job:

* ``well_formed_links``  strict: only exact ``<s> <p> <o> .`` statements, brackets removed.
* ``split_links``        split at single spaces, first and last character of each term
                         removed, every line with three fields kept (the RDD job's reading).
* ``raw_links``          split at single spaces, terms kept as written, lines whose third
                         field is a quoted literal skipped (the DataFrame job's reading).

All are narrow transformations: no shuffle, one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import edition_of, field, fields, is_well_formed, strip_ends


def well_formed_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Well-formed statements as (line_id?, edition?, source, predicate, target).

    Keeps ``line_id`` and an ``edition`` column when the input has
    ``line_id`` / ``dump_file``.  Repeated lines stay repeated; self-links stay.
    """
    parts = fields(F.col(line_col))
    keep = []
    if "line_id" in lines.columns:
        keep.append(F.col("line_id"))
    if "dump_file" in lines.columns:
        keep.append(edition_of("dump_file").alias("edition"))
    return (
        lines.where(is_well_formed(line_col))
        .select(
            *keep,
            strip_ends(field(parts, 1)).alias("source"),
            strip_ends(field(parts, 2)).alias("predicate"),
            strip_ends(field(parts, 3)).alias("target"),
        )
    )


def link_ends(line_col: str = "line") -> list[Column]:
    """``source`` and ``target`` of a well-formed statement, without brackets."""
    parts = fields(F.col(line_col))
    return [strip_ends(field(parts, 1)).alias("source"), strip_ends(field(parts, 3)).alias("target")]


def link_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The bag of (source, target) edges of the well-formed statements."""
    return lines.where(is_well_formed(line_col)).select(*link_ends(line_col))


def parse_triples(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at single spaces into source, predicate, target (null if missing)."""
    parts = fields(F.col(line_col))
    keep = [F.col("line_id")] if "line_id" in lines.columns else []
    return lines.select(
        *keep,
        field(parts, 1).alias("source"),
        field(parts, 2).alias("predicate"),
        field(parts, 3).alias("target"),
    )


def strip_iri_brackets(triples: DataFrame) -> DataFrame:
    """Remove the first and last character of every term, whatever they are."""
    return triples.select(
        *[
            strip_ends(c).alias(c) if c in ("source", "predicate", "target") else F.col(c)
            for c in triples.columns
        ]
    )


def project_edges(triples: DataFrame) -> DataFrame:
    """Drop the predicate; rows without a target (short lines) give no edge."""
    return triples.where(F.col("target").isNotNull()).select("source", "target")


def split_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Edges of every line with at least three fields, terms stripped of their end characters."""
    return project_edges(strip_iri_brackets(parse_triples(lines.select(line_col), line_col)))


def raw_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Edges of every line with at least three fields whose third field is no quoted literal.

    Terms are kept exactly as written, angle brackets included.
    """
    parts = fields(F.col(line_col))
    third = field(parts, 3)
    return (
        lines.select(field(parts, 1).alias("source"), third.alias("target"))
        .where(F.col("target").isNotNull() & ~F.col("target").startswith('"'))
    )
