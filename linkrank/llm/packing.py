"""Pack tokenised documents into fixed-length training sequences by best fit.

Documents are tokenised once, where they lie.  A document longer than a
sequence is cut into full pieces; nothing else is ever cut.

Packing is bulk-synchronous best fit.  Pieces and open sequences are kept
sorted by size, and each superstep places all pieces of one length, longest
first: a successor sweep over the open gaps gives every piece the smallest gap
that holds it.  Pieces of equal length and gaps of equal size are
interchangeable, so the sweep works on size classes with counts.  There are at
most ``capacity`` classes on either side, however many documents there are.
Which piece takes which place of its class is settled by its rank within the
length, in one distributed join at the end.
"""

from __future__ import annotations

import functools
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

#: Pieces numbered by one task at a time; a more frequent length is numbered in several groups.
RANK_GROUP_ROWS = 50_000
#: Words whose ids a Python worker remembers, and the longest of them.
WORD_CACHE = 200_000
WORD_CHARS = 40

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLAN = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long"


#: Python's split() also splits at these four; the tokenizer does not take them for white space.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_PUNCTUATION = "!#$%&*,.:;?|"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class _WordIds(dict):
    """Token ids of a white-space-free chunk, as little-endian unsigned 32-bit bytes.

    Chunks repeat, so each is tokenised about once per worker.  A full cache
    keeps what it holds: frequent words come early.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        # A letter may become two characters in lower case, of which the second joins the punctuation.
        if stem and stem[-1].lower().isalnum():
            # Remembered once, whatever capitals and punctuation it comes with.
            plain = stem.lower() if stem.isascii() else stem
            ids = self._stem_ids(plain) if plain == word else self[plain]
            if len(stem) < len(word):
                ids += self[word[len(stem) :]]
        else:
            ids = self._encoded(word)
        if len(self) < WORD_CACHE and len(word) <= WORD_CHARS:
            self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _stem_ids(self, stem: str) -> bytes:
        low = stem.lower()
        if low.isalpha() and "\u03a3" not in stem and unicodedata.is_normalized("NFC", stem):
            # A run of letters is one unit: only the merges are left to do.
            spelled = "".join([self.letters[byte] for byte in low.encode()])
            return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(spelled)])
        return self._encoded(stem)

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text. The tokenizer drops white space and never merges across it."""
        if not text:
            return b""
        if _NOT_SPACE.search(text):
            return self._encoded(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> _WordIds:
    """One word cache per Python worker, kept from task to task."""
    return _WordIds(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of every document: its place in the document, length and id checksum.

    ``end_id`` closes every document, so an empty or null text is one piece of
    one token.  Repeated rows are packed as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        end = np.asarray([end_id], dtype="<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            rows = []
            # One text at a time: a batch of long texts is not copied as a whole.
            for row, text in enumerate(batch.column("text")):
                ids = words.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length; rows of the plan table.

    A row says: pieces ranked from ``from_rank`` up to ``to_rank`` of this
    length go to consecutive sequences from ``first_sequence``, ``per_sequence``
    to each, the first at ``first_offset``.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[int] = []  # sizes of open gaps, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs (first sequence, how many)
    opened = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # too few for one more full sequence
                plan.append((length, rank, rank + left, first + full, left, capacity - gap))
                leave(gap - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, many - full)
    return plan


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces; offsets are gapless from 0."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = spark.createDataFrame(
        [(length, -(-n // RANK_GROUP_ROWS)) for length, n in counts.items()], "length long, groups long"
    )
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), _PLAN)
    # Both tables are bounded by the capacity, not by the number of documents.
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))
    )
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        grouped.groupBy("length", "group")
        .count()
        .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    )
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        grouped.withColumn("place", F.row_number().over(order) - 1)
        .join(earlier, ["length", "group"])
        .withColumn("rank", F.col("earlier") + F.col("place"))
    )
    step = F.col("rank") - F.col("from_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + (step % F.col("per_sequence")) * F.col("length")).alias("offset"),
        )
    )
