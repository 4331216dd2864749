"""Fill-in-the-middle samples against a plain reading of the cutting rule.  The texts are made up for these tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.middle_filling import UNITS, WaveletMatrix, character_classes, cut_positions, fill_in_middle, restored_text

TEXTS = {
    1: None,
    2: "",
    3: "a",
    4: " \n\t\n",
    5: "two words\nand a line\n\nlast line",
    6: "emoji 👩‍🚀 and İ, 漢字, é\r\nend ",
    7: "a marker <S> inside",
    8: "<S",
    9: "<<P" * 20,
    10: "long " * 40_000,
} | {i: f"text number {i}, with\nsome <S words> to cut " * (i % 7 + 1) for i in range(11, 160)}


def plain_version(doc_id, text):
    """(n, form, prefix length, middle length, sample), cut by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if h[3] % 100 < 20:
        return n, "spm", i, j - i, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", i, j - i, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_the_plain_version_and_restore_the_text(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3)
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("sample"), F.col("form"))).collect()
    assert len(made) == len(TEXTS)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.sample) == plain_version(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_ranks_count_every_symbol():
    symbols = np.random.default_rng(3).integers(0, 8, 300).astype(np.uint8)
    matrix = WaveletMatrix(symbols, bits=3)
    for symbol in range(8):
        for end in (0, 1, 77, 300):
            assert matrix.rank(symbol, end) == (symbols[:end] == symbol).sum()


@pytest.mark.parametrize("unit, pattern", [("word", r"\S+"), ("line", r"[^\n]*\n"), ("character", r"(?s).")])
def test_cuts_fall_behind_whole_units(unit, pattern):
    text = TEXTS[5]
    ends = [0] + [m.end() for m in re.finditer(pattern, text)]
    for a in range(len(ends)):
        for b in range(len(ends)):
            assert cut_positions(text, unit, (a, b)) == (len(ends) - 1, ends[min(a, b)], ends[max(a, b)])


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(5, TEXTS[5], "x", 1), (5, TEXTS[5], "x", 1), (None, "no id here", "y", 2)], "doc_id long, text string, form string, cut int"
    )
    rows = fill_in_middle(docs, unit="word", plain_percent=0).collect()
    assert len(rows) == 3 and len({r.sample for r in rows if r.doc_id == 5}) == 1
    assert all(r.form in ("psm", "spm") and r.cut in (1, 2) for r in rows)
    assert fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="page")
    assert set(UNITS) == {"character", "word", "line"} and len(character_classes("")) == 0
