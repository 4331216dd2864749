"""Fill-in-the-middle samples: a text is cut twice and its middle moves to the end.

Every character has a class: inside a word, last of a word, blank, or last of a
line.  A wavelet matrix over the classes of a text answers how many characters of
a class precede a position.  The unit to cut at (character, word or line) is a
set of classes that end a unit, so summed ranks count the units before any
position, and bisection on those sums finds where a given number of units ends.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

IN_WORD, WORD_END, BLANK, LINE_END = range(4)
#: Classes of the characters that end a unit.
UNITS = {"character": (IN_WORD, WORD_END, BLANK, LINE_END), "word": (WORD_END,), "line": (LINE_END,)}

_BLANKS = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], dtype=np.uint32)
_CUTS = "units long, first long, second long"


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one level for each of their bits."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs before position ``end``."""
        start = 0
        for bit, before, zeros in self.levels:
            ones = int(before[start]), int(before[end])
            start, end = (zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


def character_classes(text: str) -> np.ndarray:
    """The class of every code point.  The last one ends a word or line that is still open."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = np.isin(points, _BLANKS)
    classes = np.where(blank, BLANK, IN_WORD).astype(np.uint8)
    classes[~blank & np.append(blank[1:], True)] = WORD_END
    classes[points == 0x0A] = LINE_END
    return classes


def cut_positions(text: str, unit: str, draws: tuple[int, int]) -> tuple[int, int, int]:
    """Units of the text, and the positions after ``draw % (units + 1)`` of them, in order.

    With lines, an unfinished last line is no unit of its own and stays in the last part.
    """
    matrix = WaveletMatrix(character_classes(text), bits=2)

    def units_before(position: int) -> int:
        return sum(matrix.rank(c, position) for c in UNITS[unit])

    units = units_before(len(text))
    first, second = sorted(draw % (units + 1) for draw in draws)
    positions = range(len(text) + 1)
    return units, bisect_left(positions, first, key=units_before), bisect_left(positions, second, key=units_before)


def _cuts(unit: str):
    @F.pandas_udf(_CUTS)
    def cuts(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = [cut_positions(*row) for row in zip(text, [unit] * len(text), zip(a.tolist(), b.tolist()))]
        return pd.DataFrame(found, columns=["units", "first", "second"], dtype="int64")

    return cuts


def draws(key: Column, salt: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on the salt and the key's decimal text alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(salt)), key.cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, unit: str = "character", plain_percent: int = 10, spm_percent: int = 20, salt: int = 1
) -> DataFrame:
    """``docs`` with the columns ``sample``, ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it is.  Plain are empty and null texts,
    texts that hold a marker, and ``plain_percent`` of the others; of the rest,
    ``spm_percent`` are ``spm``.  Draws depend on ``doc_id`` alone, so reruns and
    repeated rows agree, and rows without an id all share one draw.
    ``prefix_chars`` and ``middle_chars`` are null where the text is plain.
    Input columns of the new names are replaced.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, got {unit!r}")
    text = F.coalesce(F.col("text"), F.lit(""))
    a, b, for_plain, for_order = draws(F.col("doc_id"), salt)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (for_plain % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(for_order % 100 < spm_percent, "spm").otherwise("psm")
    kept = [c for c in docs.columns if c.lower() not in ("sample", "form", "units", "prefix_chars", "middle_chars")]
    name = free_name(kept, "cut")
    cut = docs.select(*kept, form.alias("form"), _cuts(unit)(text, a, b).alias(name))

    first, second = F.col(name)["first"], F.col(name)["second"]
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    sample = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        *kept,
        sample.alias("sample"),
        "form",
        F.col(name)["units"].alias("units"),
        F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"),
    )


def restored_text(sample: Column, form: Column) -> Column:
    """The text that a sample was made from, read from the sample and its form alone."""

    def between(start: str, end: str) -> Column:
        rest = F.substring(sample, F.lit(len(start) + 1), F.length(sample))
        return F.substring_index(rest, end, 1)

    def after(marker: str) -> Column:
        return F.substring(sample, F.locate(marker, sample) + len(marker), F.length(sample))

    def inner(start: str, end: str) -> Column:
        return F.substring_index(after(start), end, 1)

    psm = F.concat(between(PREFIX, SUFFIX), after(MIDDLE), inner(SUFFIX, MIDDLE))
    spm = F.concat(inner(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == "plain", sample).when(form == "psm", psm).otherwise(spm)
