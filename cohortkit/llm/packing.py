"""Best-fit packing of tokenised documents into training sequences of fixed length.

The plan is made over the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, so planning costs the same for a thousand or a
trillion documents. Pieces then take the planned places by joining on their rank
among pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import NULL_ID, with_workers, written

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# white space as the split pattern has it; Python's own \s also holds \x1c to \x1f
_SPACE = "\\t\\n\\v\\f\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_REMEMBERED = 200_000  # chunks a worker keeps the ids of


class TokenIds(dict):
    """Token ids of texts under a byte-level BPE vocabulary file, as little-endian 32-bit integers.

    A text splits at white space into chunks that tokenise independently; the
    ids of the chunks seen first are remembered.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        whole = Tokenizer.from_file(path)
        special = {t.content for t in whole.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        byte_of = self._bytes_by_letter()
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in whole.get_vocab().items() if piece not in special}
        self.path, self.pieces = path, ranks.keys()
        self.encode = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def whole(self):
        """The tokenizer itself, for the rare text that holds a special token."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    @staticmethod
    def _bytes_by_letter() -> dict[str, int]:
        """Vocabulary files write each byte as a visible letter: itself, or the next one from U+0100."""
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(self) < _REMEMBERED and len(chunk) <= 40:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        if self.special and self.special.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of equal lengths.

    Returns rows ``(length, first_rank, bins, first_bin, offset)``: the piece of
    that length with rank ``first_rank + i + j * bins`` goes to bin
    ``first_bin + i`` at ``offset + j * length``. Bins that are filled alike stay
    together as one range, so the plan grows with ``capacity`` only.
    """
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: ranges (first bin, bins)
    rows, bins_made = [], 0

    def place(length: int, rank: int, left: int, first: int, bins: int, room: int) -> int:
        """Fills a range of equal bins with up to ``left`` pieces; returns how many it took."""
        each = room // length
        full = min(bins, left // each)
        if full:
            rows.append((length, rank, full, first, capacity - room))
            if room - each * length:
                open_bins[room - each * length].append((first, full))
        taken = full * each
        if full < bins:
            rest = left - taken
            if rest:  # the last bin that this length reaches is filled in part
                rows.append((length, rank + taken, 1, first + full, capacity - room))
                open_bins[room - rest * length].append((first + full, 1))
                taken, full = left, full + 1
            if full < bins:
                open_bins[room].append((first + full, bins - full))
        return taken

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        for room in sorted(r for r in open_bins if r >= length):
            ranges = open_bins.pop(room)
            while ranges and left:
                taken = place(length, rank, left, *ranges.pop(), room)
                left, rank = left - taken, rank + taken
            if ranges:
                open_bins[room] += ranges
            if not left:
                break
        if left:
            bins = -(-left // (capacity // length))
            place(length, rank, left, bins_made, bins, capacity)
            bins_made += bins
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cuts each document's tokens, with ``end_id`` after them, into pieces of at most ``capacity``.

    A null text counts as empty. The first piece takes the remainder, the
    others are full. Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    with_workers(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = TokenIds(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = ids_of.of(text) + end
                total = len(ids) // 4
                start, stop, piece = 0, total % capacity or min(total, capacity), 0
                while start < total:
                    out.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs all documents into as few sequences of ``capacity`` tokens as best-fit finds.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Repeated
    rows are packed as often as they occur; a null identifier stays null; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id))
    # ranks within a length are numbered in slices, so that a very common length is no single task
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    sizes = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select("length", "slice", (F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")).alias("before"))
    ranked = pieces.withColumn("in_slice", F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    ranked = ranked.join(before, ["length", "slice"]).withColumn("rank", F.col("before") + F.col("in_slice"))
    # the ranges of a length as one sorted array: the last that starts at or before the rank holds it
    ranges = defaultdict(list)
    for length, first_rank, bins, first_bin, offset in plan(histogram, capacity):
        ranges[length].append((first_rank, bins, first_bin, offset))
    places = spark.createDataFrame([(k, sorted(v)) for k, v in ranges.items()],
                                   "length long, ranges array<struct<first_rank:long,bins:long,first_bin:long,offset:long>>")
    # at most `capacity` rows, whatever the corpus
    placed = ranked.join(F.broadcast(places), "length").withColumn(
        "r", F.element_at(F.filter("ranges", lambda x: x["first_rank"] <= F.col("rank")), -1))
    step = F.col("rank") - F.col("r.first_rank")
    return placed.select(
        F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")).alias("doc_id"), "piece", "start", "length", "ids_crc32",
        (F.col("r.first_bin") + step % F.col("r.bins")).alias("sequence_id"),
        (F.col("r.offset") + F.floor(step / F.col("r.bins")).cast("long") * F.col("length")).alias("offset"))
