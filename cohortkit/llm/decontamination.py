"""Finds benchmark items inside documents, also when some of their words were changed.

An item that occurs with at most ``k`` word edits, cut into ``k + 1`` pieces, has at
least one piece unchanged. Exact piece hits are found first; each is then verified
with Myers' bit-parallel edit distance around the hit.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import stretch_hashes, with_workers

_TABLE_BITS = 20
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_OTHER_MARKS = re.compile("[\\u00a0\\u00a1\\u00ab\\u00b7\\u00bb\\u00bf\\u2000-\\u206f\\u3000-\\u3003]")  # spaces, quotes, dashes
# scripts written without spaces: Thai to Burmese, Khmer, kana, Chinese characters; each character counts as a word
_UNSPACED = re.compile("([\\u0e00-\\u109f\\u1780-\\u17ff\\u3040-\\u30ff\\u3400-\\u4dbf\\u4e00-\\u9fff\\uf900-\\ufaff\\U00020000-\\U0003ffff])")
LEAKS = "array<struct<item_id:long,edits:int,first_word:int>>"


def compared_words(text: str) -> list[bytes]:
    """Lower-case words without punctuation; where a script has no spaces, characters."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _OTHER_MARKS.sub(" ", text))
    return text.lower().encode().translate(_BLANKS).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some stretch of ``text``, and where that stretch ends."""
    masks: dict[int, int] = defaultdict(int)
    for i, w in enumerate(pattern):
        masks[w] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, edits = full, 0, len(pattern)
    best = edits, 0
    for end, w in enumerate(text, 1):
        same = masks.get(w, 0)
        across = (((same & plus) + plus) ^ plus) | same
        up, down = minus | ~(across | plus) & full, plus & across
        edits += bool(up & top) - bool(down & top)
        same |= minus
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(same | up) & full, up & same
        best = min(best, (edits, end))
    return best


class PieceIndex:
    """The pieces of a block of items, found by the hash of their first words."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_words: int, min_letters: int):
        self.items, pieces = [], []
        for item_id, text in items:
            own = compared_words(text or "")
            words, short = _hashes(own), len(own) < min_words
            if not own or short and len(b"".join(own)) < min_letters:
                continue
            edits = 0 if short else int(edit_share * len(words))
            bounds = [len(words) * i // (edits + 1) for i in range(edits + 2)]
            pieces += [(len(self.items), a, b) for a, b in zip(bounds, bounds[1:])]
            self.items.append((item_id, words, edits))
        self.anchor = min((b - a for _, a, b in pieces), default=1)
        self.by_anchor: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        for item, a, b in pieces:
            key = int(stretch_hashes(self.items[item][1][a:a + self.anchor], self.anchor)[0])
            self.by_anchor[key].append((item, a, b))
            self.known[key & (1 << _TABLE_BITS) - 1] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item, edits, first word)`` for each item in the text: its closest occurrence."""
        words = _hashes(compared_words(text or ""))
        keys = stretch_hashes(words, self.anchor)
        at = np.flatnonzero(self.known[keys & np.uint64((1 << _TABLE_BITS) - 1)])
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for place, key in zip(at.tolist(), keys[at].tolist()):
            for item, a, b in self.by_anchor.get(key, ()):
                item_id, pattern, edits = self.items[item]
                start = place - a
                if (item, start) in tried or found.get(item, (1,))[0] == 0 or not np.array_equal(words[place:place + b - a], pattern[a:b]):
                    continue
                tried.add((item, start))
                low = max(0, start - edits)
                fewest, end = best_match(pattern.tolist(), words[low:start + len(pattern) + edits].tolist())
                if fewest <= edits:
                    found[item] = min(found.get(item, (edits + 1, 0)), (fewest, max(0, low + end - len(pattern))))
        return [(self.items[i][0], *m) for i, m in sorted(found.items())]


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               edit_share: float = 0.2, min_words: int = 8, min_letters: int = 20, items_at_once: int = 20_000, result: str = "leaks") -> DataFrame:
    """Adds the array ``result`` (``item_id, edits, first_word``) of benchmark items found in each document.

    Words are compared without case and punctuation; up to ``edit_share`` of an
    item's words may be changed, missing or added. Items under ``min_words``
    words must occur unchanged; if they also have under ``min_letters`` bytes, like
    "yes" or "in 1912", ordinary prose holds them too, and they are not searched. Nor
    are null ones. Items are searched in blocks of ``items_at_once``, so a large benchmark
    never has to fit in a worker. A null or empty text has no leaks; repeated
    items are reported each. An existing column ``result`` is replaced.
    """
    with_workers(docs.sparkSession)

    def found_by(index: PieceIndex):
        @F.pandas_udf(LEAKS)
        def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([[{"item_id": i, "edits": e, "first_word": w} for i, e, w in index.leaks(t)] for t in texts.tolist()], dtype=object)

        return leaks.asNondeterministic()  # else a filter on the result would run it twice

    rows = items.select(F.col(item_id_col).cast("long"), item_text_col).where(F.col(item_text_col).isNotNull()).toLocalIterator()
    found, block = [], []
    for row in rows:
        block.append((row[0], row[1]))
        if len(block) == items_at_once:
            found.append(found_by(PieceIndex(block, edit_share, min_words, min_letters))(text_col))
            block = []
    if block:
        found.append(found_by(PieceIndex(block, edit_share, min_words, min_letters))(text_col))
    return docs.withColumn(result, F.concat(*found) if found else F.lit(None).cast(LEAKS))
