"""Token counts under greedy longest-match tokenisation, in time linear in the text.

The vocabulary is a trie whose nodes have a failure link: where matching goes on
when no child fits, and how many finished tokens that leaves behind. A word is read
once from left to right, never backtracks, and no token is ever built.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.packing import TokenIds
from cohortkit.llm.support import with_workers

_REMEMBERED = 500_000


class LongestMatch(dict):
    """Number of greedy longest-match tokens of words; the words seen first are remembered.

    ``vocabulary`` holds byte strings, every single byte that may occur among them.
    """

    def __init__(self, vocabulary: Iterator[bytes]):
        super().__init__()
        self.children: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if (child := self.children[node].get(byte)) is None:
                    child = self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = child
            whole.add(node)
        self.fail, self.popped = [0] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    below.append(node)
                    if node in whole:  # the piece itself is the longest match that ends here
                        self.popped[node] = 1
                        continue
                    if not parent:
                        raise ValueError(f"the vocabulary lacks the single byte {byte}")
                    popped, at = self.popped[parent], self.fail[parent]
                    while byte not in self.children[at]:
                        if not at:
                            raise ValueError(f"the vocabulary lacks the single byte {byte}")
                        popped, at = popped + self.popped[at], self.fail[at]
                    self.fail[node], self.popped[node] = self.children[at][byte], popped
            level = below

    def __missing__(self, word: bytes) -> int:
        count = node = 0
        children, fail, popped = self.children, self.fail, self.popped
        for byte in b" " + word:
            while (child := children[node].get(byte)) is None:
                if not node:
                    raise ValueError(f"the vocabulary lacks the single byte {byte}")
                count, node = count + popped[node], fail[node]
            node = child
        while node:
            count, node = count + popped[node], fail[node]
        if len(self) < _REMEMBERED and len(word) <= 40:
            self[word] = count
        return count


@lru_cache(1)
def matcher(tokenizer: str) -> LongestMatch:
    return LongestMatch(TokenIds(tokenizer).pieces)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text", result: str = "token_counts") -> DataFrame:
    """Adds the struct ``result`` (``n_words, n_tokens``) to every row.

    Words stand between ASCII white space and are matched with a space in
    front, as byte-level vocabularies have them. ``tokenizer`` is such a
    vocabulary file, by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names. A null or empty text has no words. An existing column
    ``result`` is replaced.
    """
    with_workers(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = matcher(tokenizer)
        for texts in batches:
            rows = []
            for text in texts.tolist():
                words = (text or "").encode().split()
                rows.append((len(words), sum(map(tokens.__getitem__, words))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.withColumn(result, counted.asNondeterministic()(F.col(f"`{text_col}`")))
