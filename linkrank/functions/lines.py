"""Column expressions over raw dump lines.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One N-Triples link statement: three IRIs in angle brackets, single spaces,
# a final " ." and nothing after it.  Java regex: \z is the true end of input
# ($ would also match before a trailing carriage return).
WELL_FORMED_LINE = r"^<[^<> ]+> <[^<> ]+> <[^<> ]+> \.\z"

# Reasons a line is not well formed, tested in this order; the first that
# applies is reported, 'other' when none does.
MALFORMED_REASONS = (
    "empty",
    "comment",
    "tab",
    "carriage_return",
    "trailing_space",
    "double_space",
    "blank_node",
    "too_few_terms",
    "literal",
    "no_final_dot",
    "other",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(line: str | Column = "line") -> Column:
    """True when the line is exactly one link statement ``<s> <p> <o> .``."""
    return _col(line).rlike(WELL_FORMED_LINE)


def fields(line: str | Column = "line") -> Column:
    """The line split at every single space; two spaces give an empty field."""
    return F.split(_col(line), " ")


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, null when it does not exist."""
    return F.get(parts, position - 1)


def strip_ends(value: str | Column) -> Column:
    """Drop the first and the last character (code points); null stays null."""
    v = _col(value)
    return v.substr(F.lit(2), F.length(v) - F.lit(2))


def edition_of(dump_file: str | Column = "dump_file") -> Column:
    """The language edition: the text between 'links_' and the next '/'."""
    return F.regexp_extract(_col(dump_file), r"links_([^/]*)", 1)


def malformed_reason(line: str | Column = "line") -> Column:
    """The first reason a line is not a well-formed statement, null when it is."""
    v = _col(line)
    parts = fields(v)
    n = F.size(parts)
    third = field(parts, 3)
    return (
        F.when(is_well_formed(v), F.lit(None).cast("string"))
        .when(v == "", "empty")
        .when(v.startswith("#"), "comment")
        .when(F.instr(v, "\t") > 0, "tab")
        .when(v.endswith("\r"), "carriage_return")
        .when(v.endswith(" "), "trailing_space")
        .when(F.instr(v, "  ") > 0, "double_space")
        .when(v.startswith("_:"), "blank_node")
        .when(n < 3, "too_few_terms")
        .when(third.startswith('"'), "literal")
        .when(n == 3, "no_final_dot")
        .otherwise("other")
    )


def line_quality(line: str | Column = "line") -> Column:
    """'ok' for a well-formed line, else its first malformed reason."""
    return F.coalesce(malformed_reason(line), F.lit("ok"))
