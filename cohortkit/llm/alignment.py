"""How the tokens of two tokenizers line up: a byte-level BPE (A) and a SentencePiece model (B).

Both tokenizers report which characters a token comes from. Those spans place most
token ends at once; where several tokens share a character, the bytes that they
decode to place the ends within it. Tokens of A and B are linked where their bytes
overlap, and wherever both have an end a new group begins.

Words repeat, so each task remembers how the words it met first line up. Counts
over the corpus never have to fit into one task: documents are aligned in blocks,
a block holds each linked pair of ids once, and only these pairs are counted and
looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.packing import _SPACE, TokenIds
from cohortkit.llm.support import with_workers, written

_REMEMBERED = 250_000  # words a worker keeps the alignment of
_GUARD = " x"  # stands before words that follow a letter
_LEARNED_AT_ONCE = 20_000  # words; bounds the token objects that exist at a time
BLOCK_CHARS = 2_000_000  # a block ends with the document that reaches this length


def _flat(parts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``parts[start:start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return parts[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class Aligner:
    """Aligns texts, each read with a space in front, under two vocabulary files."""

    def __init__(self, bpe_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(bpe_path), SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte_of = TokenIds._bytes_by_letter()
        self.a_bytes = {i: bytes(byte_of.get(c, 0) for c in piece) for piece, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.guard = len(self.b.encode(_GUARD[1:], return_type=int))
        self.words_of = self._cuts([p.replace("▁", " ") for i, p in enumerate(pieces) if not self.b.is_byte(i)])
        # ids as text, with the sign that stands before them: ; and , for A, then | and , for B
        self.a_size, self.b_size = len(self.a_bytes), len(pieces)
        self.written = [sign + b"%d" % i for sign, n in ((b";", self.a_size), (b",", self.a_size), (b"|", self.b_size), (b",", self.b_size))
                        for i in range(n)]
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.empty((0, 5), np.int64)  # of each word: A tokens, B tokens, groups, links, and whether its bytes differ
        self.links = np.empty(0, np.int64)  # linked ids of all words in turn: A id << 32 | B id
        self.first = np.empty(0, np.int64)

    @staticmethod
    def _cuts(pieces: list[str]) -> Callable[[str], list[str]]:
        """Splits texts where neither tokenizer has a token: before a space or line feed, and between a letter and a full stop or the like.

        A has no such tokens by its pattern; for B the vocabulary tells.
        """
        crossed = {c for p in pieces for c in re.findall(f"[^{_SPACE}]([ \\n])", p)}
        blanks = "".join({" ", "\n"} - crossed)
        if " " not in blanks:
            return lambda text: [text]
        joined = "".join({c for p in pieces for c in re.findall(r"([^\W\d_])[.,;:!?]", p)})  # such characters don't count as letters
        letter = f"[^\\W\\d_{joined}]"
        inside = f"{letter}+|(?<!{letter})[.,;:!?]|[\\d_{joined}]|[^\\w.,;:!?{_SPACE}]|(?![{blanks}])[{_SPACE}][{_SPACE}]*"
        return re.compile(f"(?:[{blanks}][{_SPACE}]*|[.,;:!?])(?:{inside})*").findall

    def _ends(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A's and B's tokens; None if they decode to other bytes."""
        raw = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(_GUARD[1:] + text, return_type="proto").pieces[self.guard:]
        a_ids, b_ids = a.ids, [p.id for p in b]
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            return None
        spans = np.array(a.offsets, np.int64).reshape(-1, 2)
        if len(raw) != len(text):  # from characters to bytes
            code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            spans = np.r_[0, np.cumsum(width)][spans]
        a_ends = self._refined(spans[:, 0], spans[:, 1], a_parts)
        spans = np.array([(p.begin, p.end) for p in b], np.int64).reshape(-1, 2) - 1
        return np.array(a_ids, np.int64), a_ends, np.array(b_ids, np.int64), self._refined(spans[:, 0], spans[:, 1], b_parts)

    @staticmethod
    def _refined(begins: np.ndarray, ends: np.ndarray, parts: list[bytes]) -> np.ndarray:
        """Token ends in bytes: the spans', and within characters that tokens share the decoded bytes'."""
        shared = np.flatnonzero((begins[1:] < ends[:-1]) | (ends[:-1] == begins[:-1]))
        ends = ends.copy()
        for i in shared:  # in order, so that the end before is right already
            ends[i] = (ends[i - 1] if i else 0) + len(parts[i])
        return ends

    def learn(self, words: set[str]) -> None:
        """Aligns new words, joined so that each stands where a text would be cut."""
        alone = [w for w in words if w[-1].isspace()]  # would join what follows
        together = [w for w in words if w[0].isspace() and not w[-1].isspace()]
        for w in words:
            if not w[0].isspace() and not w[-1].isspace():
                together += (_GUARD, w)  # after a letter
        for start in range(0, len(together), _LEARNED_AT_ONCE):
            self._learn(together[start:start + _LEARNED_AT_ONCE])
        for w in alone:
            self._learn([w])

    def _learn(self, words: list[str]) -> None:
        found = self._ends("".join(words))
        if found is None and len(words) > 1:
            self._learn(words[: len(words) // 2])
            return self._learn(words[len(words) // 2:])
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        if found is None:
            self.groups.append(b"")
            return self._add(np.array([[0, 0, 0, 0, 1]]), np.empty(0, np.int64))
        a_ids, a_ends, b_ids, b_ends = found
        at_a, at_b = np.zeros((2, max(a_ends[-1], b_ends[-1]) + 1), bool)
        at_a[a_ends] = at_b[b_ends] = True
        either, both = np.flatnonzero(at_a | at_b), at_a & at_b  # a link ends at each of the former, a group at each of the latter
        before_a, before_b, before_cut = (np.cumsum(x) - x for x in (at_a, at_b, both))
        word_ends = np.cumsum([len(w.encode()) for w in words])
        until = [np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends, np.flatnonzero(both), either)]
        counts = np.stack([np.diff(u, prepend=0) for u in until] + [np.zeros(len(words), np.int64)], axis=1)
        self._add(counts, a_ids[before_a[either]] << 32 | b_ids[before_b[either]])
        # tokens by group, A's first, each written with its sign
        group_a, group_b = before_cut[a_ends], before_cut[b_ends]
        signed = np.r_[a_ids + self.a_size * (np.diff(group_a, prepend=-1) == 0),
                       b_ids + 2 * self.a_size + self.b_size * (np.diff(group_b, prepend=-1) == 0)]
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        parts = list(map(self.written.__getitem__, signed[order].tolist()))
        start = 0
        for end in (until[0] + until[1]).tolist():
            self.groups.append(b"".join(parts[start:end]))
            start = end
        return None

    def _add(self, counts: np.ndarray, links: np.ndarray) -> None:
        self.first = np.r_[self.first, len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]]
        self.counts, self.links = np.concatenate([self.counts, counts]), np.r_[self.links, links]

    def forget(self) -> None:
        """Keeps what was learned first, up to a fixed number of words."""
        if len(self.groups) > _REMEMBERED:
            self.number = {w: i for w, i in self.number.items() if i < _REMEMBERED}
            self.links = self.links[: self.first[_REMEMBERED]].copy()
            self.counts, self.first = self.counts[:_REMEMBERED].copy(), self.first[:_REMEMBERED].copy()
            del self.groups[_REMEMBERED:]

    def block(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For each text the counts, the hash of its groups, and all its links."""
        words = [self.words_of(" " + t) if t else [] for t in texts]
        if new := set().union(*words) - self.number.keys():
            self.learn(new)
        counts, hashes, links = np.zeros((len(texts), 4), np.int64), [], []
        for k, ws in enumerate(words):
            numbers = list(map(self.number.__getitem__, ws))
            at = np.array(numbers, np.int64)
            of = self.counts[at]
            if not len(at) or of[:, 4].any():
                hashes.append("")
                links.append(np.empty(0, np.int64))
                continue
            counts[k] = of[:, :4].sum(0)
            hashes.append(hashlib.sha256(b"".join(map(self.groups.__getitem__, numbers))[1:]).hexdigest())
            links.append(_flat(self.links, self.first[at], of[:, 3]))
        self.forget()
        return counts, hashes, links


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARS or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def align(docs: DataFrame, bpe_path: str | None = None, piece_path: str | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Aligns both tokenisations of every text and weighs the links by how common they are.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names. A text is read with a space in front. Returns
    per row ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``, ``n_best`` (links
    that no other B id has more documents for than theirs, under the same A id),
    ``count_sum`` (over links, the documents that hold the same pair of ids) and
    ``groups_sha256``, the hash of ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty hash. Repeated rows count as documents
    of their own; an empty table gives no rows; other columns are not looked at.
    """
    spark = docs.sparkSession
    with_workers(spark)
    paths = (bpe_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
             piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        if paths not in _ALIGNERS:
            _ALIGNERS[paths] = Aligner(*paths)
        aligner, block = _ALIGNERS[paths], TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            for part in _blocks(texts):
                counts, hashes, links = aligner.block(texts[part])
                pairs = np.unique(np.concatenate(links))
                holds, places = np.zeros(len(pairs), np.int32), []
                for link in links:
                    at, times = np.unique(np.searchsorted(pairs, link), return_counts=True)
                    holds[at] += 1
                    # small differences compress well
                    places.append(np.stack([np.diff(at, prepend=0), times]).astype("<i4").tobytes())
                out = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups", "n_links"])
                out.insert(0, "doc_id", ids.iloc[part].array)
                out["groups_sha256"], out["places"], out["block"] = hashes, places, block
                out["pairs"], out["holds"] = [pairs] + [None] * (len(out) - 1), [holds] + [None] * (len(out) - 1)
                block += 1
                yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = written(texts.mapInPandas(aligned, f"{columns}, places binary, block long, pairs array<long>, holds array<int>"))
    seen = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holds")).alias("place", "x"))
    seen = seen.select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.holds").alias("holds"))
    counts = seen.groupBy("pair").agg(F.sum("holds").alias("n"))
    # an A id has at most as many pairs as B has ids
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == most).alias("best"))
    values = seen.join(counts, "pair").select(F.col("block").alias("of"), "place", "n", "best")

    def weighed(docs: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("place")
        n, best = values["n"].to_numpy(np.int64), values["best"].to_numpy(np.int64)
        sums = []
        for places in docs["places"]:
            at, times = np.frombuffer(places, "<i4").reshape(2, -1).astype(np.int64)
            at = np.cumsum(at)
            sums.append((int(times @ best[at]), int(times @ n[at])))
        docs["n_best"], docs["count_sum"] = zip(*sums)
        return docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    result = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    found = blocks.drop("pairs", "holds").groupBy("block").cogroup(values.groupBy("of")).applyInPandas(weighed, result)
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))
