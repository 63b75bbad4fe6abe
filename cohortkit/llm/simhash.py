"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints of 64 bits are cut into three segments. When two of them differ in
at most three bits, at least two segments differ in at most one bit each (two
segments with two or more would make four). A segment is a word of the binary
Golay code's space (23 bits, zeros in front): decoding it, and each word one bit
away, gives at most six codewords, and two segments at most one bit apart always
share one of them. So two fingerprints that may be linked share a key made of two
segments' codewords; fingerprints under one key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import Forest, components, spanning_links
from cohortkit.llm.support import NULL_ID, with_workers, written

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, generates the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
MAX_BITS = 3  # the keys above hold for up to this many differing bits
_SMALL_GROUP = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: bit i is set if it is set in over half of their XXH64 hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total, counts = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter((xxh64_intdigest(s, 42) for s in islice(shingles, 1 << 16)), np.uint64)):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(part)
        if len(part) < 1 << 16:
            break
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


@lru_cache(1)
def _errors_by_syndrome() -> np.ndarray:
    """The one error pattern of at most three bits behind each of the code's 2,048 syndromes."""
    table = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            table[_syndrome(np.array([word]))[0]] = word
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of the division by the generator polynomial."""
    rest = words.astype(np.int64, copy=True)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 leading bits of the codeword nearest to each 23-bit word."""
    return (words ^ _errors_by_syndrome()[_syndrome(words)]) >> 11


def nearby_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each word and of all words one bit away, a row each; repeats are -1."""
    flips = np.concatenate([[0], 1 << np.arange(width)])
    found = np.sort(codeword_index(words[:, None] ^ flips[None, :]), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint, as ``(key, position of the fingerprint)``."""
    near = [nearby_codewords((prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1), width) for low, width in SEGMENTS]
    keys, owners = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        both = (near[i][:, :, None] << 12 | near[j][:, None, :]) | pair << 24
        real = (near[i][:, :, None] >= 0) & (near[j][:, None, :] >= 0)
        keys.append(both[real])
        owners.append(np.nonzero(real)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _links_in_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that span each set of reachable fingerprints; every one is compared with those not yet reached."""
    left = prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            found, left = left[near], left[~near]
            frontier += list(found)
            yield from ((x, y) for y in found)


def links_by_key(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among fingerprints under equal keys; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    a, b = [], []
    for start, size in zip(starts[sizes > _SMALL_GROUP], sizes[sizes > _SMALL_GROUP]):
        if pairs := list(_links_in_group(prints[start:start + size], max_bits)):
            x, y = np.array(pairs, np.uint64).T
            a.append(x)
            b.append(y)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _SMALL_GROUP), sizes))
    for step in range(1, _SMALL_GROUP):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + step])
    none = [np.empty(0, np.uint64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked by ``max_bits`` (at most 3) differing bits.

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    smallest identifier that links lead to. A null text counts as having no
    words: fingerprint zero, linked like any other. Repeated rows give repeated
    results, a null identifier sorts before all others, and an empty table gives
    no rows.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    with_workers(docs.sparkSession)

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].tolist()], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["print"].to_numpy()
            for start in range(0, len(prints), 2000):
                part = prints[start:start + 2000]
                keys, owners = candidate_keys(part.view(np.uint64))
                yield pd.DataFrame({"key": keys.astype(np.int32), "print": part[owners]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, keys, prints = Forest(), np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            keys, prints = np.r_[keys, batch["key"].to_numpy()], np.r_[prints, batch["print"].to_numpy()]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            a, b = links_by_key(keys[:whole], prints[:whole].view(np.uint64), max_bits)
            yield spanning_links(a.view(np.int64), b.view(np.int64), forest)
            keys, prints = keys[whole:], prints[whole:]
        a, b = links_by_key(keys, prints.view(np.uint64), max_bits)
        yield spanning_links(a.view(np.int64), b.view(np.int64), forest)

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = written(rows.mapInPandas(prints_of, "doc_id long, print long"))
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    keys = distinct.select("print").mapInPandas(keyed, "key int, print long")
    links = keys.repartition("key").sortWithinPartitions("key").mapInPandas(compared, "a long, b long")
    found = components(links)
    smallest = found.join(distinct, found["node"] == distinct["print"]).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = found.join(smallest, "component").select(F.col("node").alias("print"), "component_id")
    by_print = distinct.join(linked, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    restored = [F.when(F.col(c) != NULL_ID, F.col(c)).alias(c) for c in ("doc_id", "component_id")]
    return prints.join(by_print, "print").select(
        restored[0], F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), restored[1])
