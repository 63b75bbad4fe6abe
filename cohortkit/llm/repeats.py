"""Removal of long word sequences that also occur earlier in the corpus.

Windows of ``window`` consecutive words are compared by hash, but not shuffled one
by one: consecutive windows of a text with the same smallest eight-word hash
(their minimiser) form one path, and equal windows have
equal minimisers, so paths that meet under one minimiser hold every pair of equal
windows. Each path carries its source coordinates, which decide which
occurrence came first and, in the end, which words of a text go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import NULL_ID, joined_hash, mixed, stretch_hashes, with_workers

MINIMISER_WORDS = 8
CODE_BYTES = 5  # with the minimiser's 64 bits, a window is told apart by 104
_WORDS_AT_ONCE = 400_000
_PATHS = "route long, doc_id long, version long, start int, windows int, codes binary"


def _word_hashes(text: str) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def later_occurrences(keys: np.ndarray, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks entries whose key stands earlier at another place; entries come in order of place."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    group = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], np.arange(len(keys)), 0))
    first = np.empty_like(order)
    first[order] = order[group]
    return (doc != doc[first]) | (version != version[first]) | (start != start[first])


def _smallest_nearby(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    out = values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - size:width - size + n])


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of runs in which every column stays equal."""
    if not len(columns[0]):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.zeros(len(columns[0]) - 1, bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    starts = np.r_[0, np.flatnonzero(change) + 1]
    return starts, np.diff(np.r_[starts, len(columns[0])])


def compacted_paths(parts: list[tuple[int, int, int, np.ndarray]], window: int, minimiser: int) -> pd.DataFrame:
    """Paths of some stretches of documents, given as ``(doc, version, first word, word hashes)`` in order.

    Windows that already occur earlier among these stretches are settled here:
    they come back as paths without codes.
    """
    sizes = np.array([len(p[3]) for p in parts])
    words = np.concatenate([p[3] for p in parts])
    inside = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    real = np.flatnonzero(inside <= np.repeat(sizes, sizes) - window)
    keys = stretch_hashes(words, window)[real]
    least = _smallest_nearby(stretch_hashes(words, minimiser), window - minimiser + 1)[real]
    owner = np.repeat(np.arange(len(parts)), sizes)[real]
    doc, version, first = (np.array([p[i] for p in parts], np.int64)[owner] for i in range(3))
    start = first + inside[real]
    settled = later_occurrences(keys, doc, version, start)
    at, length = _runs(owner, np.where(settled, np.uint64(0), least), settled, start - np.arange(len(start)))
    codes = keys.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()
    done = settled[at]
    return pd.DataFrame({
        "route": np.where(done, mixed(keys[at]), least[at]).view(np.int64), "doc_id": doc[at], "version": version[at],
        "start": start[at].astype(np.int32), "windows": np.where(done, length, 0).astype(np.int32),
        "codes": [b"" if d else codes[CODE_BYTES * a:CODE_BYTES * (a + n)] for a, n, d in zip(at.tolist(), length.tolist(), done.tolist())]})


class _Compared:
    """Finds repeated windows in paths sorted by route and place, batch after batch.

    Between batches it keeps the first occurrence of each window of the last route.
    """

    def __init__(self):
        none = np.empty(0, np.int64)
        self.route, self.kept = None, [none.view(np.uint64), none, none, none]

    def repeats(self, paths: pd.DataFrame) -> tuple[np.ndarray, ...]:
        route, codes = paths["route"].to_numpy(), paths["codes"].tolist()
        if not len(route):
            return ()
        starts, sizes = _runs(route)
        wanted = np.repeat(sizes > 1, sizes)
        wanted[route == route[-1]] = True  # may go on in the next batch
        if self.route is not None:
            wanted[route == self.route] = True
        at = np.flatnonzero(wanted)
        raw = np.frombuffer(b"".join([codes[i] for i in at.tolist()]), np.uint8).reshape(-1, CODE_BYTES)
        code = np.zeros((len(raw), 8), np.uint8)
        code[:, :CODE_BYTES] = raw
        n = np.array([len(codes[i]) // CODE_BYTES for i in at.tolist()])
        path = np.repeat(at, n)
        keys = joined_hash(route[path].view(np.uint64), code.view(np.uint64).ravel())
        doc, version = paths["doc_id"].to_numpy()[path], paths["version"].to_numpy()[path]
        place = paths["start"].to_numpy()[path] + np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
        old = len(self.kept[0]) if self.route == route[0] else 0
        columns = [np.r_[k[:old], new] for k, new in zip(self.kept, (keys, doc, version, place))]
        later = later_occurrences(*columns)
        last = np.r_[np.full(old, self.route == route[-1]), route[path] == route[-1]]
        self.route, self.kept = route[-1], [c[last & ~later] for c in columns]
        return tuple(c[old:][later[old:]] for c in columns[1:])


def repeated_stretches(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, version, repeats`` from ``doc_id, version, text``: where repeated windows start.

    ``repeats`` lists pairs of 32-bit integers, the first window and how many follow on.
    """
    minimiser = min(MINIMISER_WORDS, window)

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, gathered = [], 0
            for doc, version, text in batch.sort_values(["doc_id", "version"]).itertuples(index=False):
                words = _word_hashes(text)
                for first in range(0, len(words) - window + 1, _WORDS_AT_ONCE):
                    parts.append((doc, version, first, words[first:first + _WORDS_AT_ONCE + window - 1]))
                    gathered += len(parts[-1][3])
                    if gathered >= _WORDS_AT_ONCE:
                        yield compacted_paths(parts, window, minimiser)
                        parts, gathered = [], 0
            if parts:
                yield compacted_paths(parts, window, minimiser)

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compared = _Compared()
        for batch in batches:
            done = batch[batch["windows"] > 0]
            doc, version, start, n = (done[c].to_numpy() for c in ("doc_id", "version", "start", "windows"))
            if found := compared.repeats(batch[batch["windows"] == 0]):
                order = np.lexsort(found[::-1])
                d, v, s = (c[order] for c in found)
                at, length = _runs(d, v, s - np.arange(len(s)))
                doc, version, start, n = np.r_[doc, d[at]], np.r_[version, v[at]], np.r_[start, s[at]], np.r_[n, length]
            order = np.lexsort((version, doc))
            doc, version, pairs = doc[order], version[order], np.stack([start, n], 1)[order].astype("<i4")
            at, length = _runs(doc, version)
            yield pd.DataFrame({"doc_id": doc[at], "version": version[at],
                                "repeats": [pairs[a:a + m].tobytes() for a, m in zip(at.tolist(), length.tolist())]})

    found = docs.mapInPandas(paths, _PATHS).repartition("route").sortWithinPartitions("route", "doc_id", "version", "start")
    found = found.mapInPandas(repeats, "doc_id long, version long, repeats binary")
    # as many pairs as the document has repeated stretches
    return found.groupBy("doc_id", "version").agg(F.collect_list("repeats").alias("repeats"))


def without_repeats(text: str, repeats: list[bytes], window: int) -> tuple[str, int, int]:
    """The words left, joined by single spaces; the number of words; the number removed."""
    words = text.encode().split()
    if not len(repeats):
        return b" ".join(words).decode(), len(words), 0
    pairs = np.frombuffer(b"".join(repeats), "<i4").reshape(-1, 2)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, pairs[:, 0], 1)
    np.add.at(edges, pairs[:, 0] + pairs[:, 1] + window - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode(), len(words), int(gone.sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   result: str = "deduplicated") -> DataFrame:
    """Adds the struct ``result`` (``text, n_words, n_removed``) to every row of ``docs``.

    A word goes if a window over it also starts earlier: in a document with a
    smaller identifier, or further up in the same one. Words are what stands
    between ASCII white space. A null text has no words. Exactly repeated rows
    are one document and share its result; texts under one identifier are
    ordered by checksum; a null identifier sorts first. An existing column
    ``result`` is replaced.
    """
    with_workers(docs.sparkSession)
    columns = [c for c in docs.columns if c != result]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    rows = rows.withColumn("id", F.coalesce(F.col("row")[id_col].cast("long"), F.lit(NULL_ID))).withColumn(
        "check", F.crc32(F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")))
    found = repeated_stretches(rows.where(F.col("row")[text_col].isNotNull()).select(
        F.col("id").alias("doc_id"), F.col("check").alias("version"), F.col("row")[text_col].alias("text")), window)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(t or "", [] if r is None else r, window) for t, r in zip(texts.tolist(), repeats.tolist())],
                            columns=["text", "n_words", "n_removed"])

    joined = rows.join(found, (rows["id"] == found["doc_id"]) & (rows["check"] == found["version"]), "left")
    return joined.select("row.*", kept.asNondeterministic()(F.col("row")[text_col], "repeats").alias(result))
