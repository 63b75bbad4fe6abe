"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter n-grams (one to three
letters, word boundaries included). Each language's labelled texts are clustered
into a few centroids, so that headlines and prose, or two dialects, need not share
one. A text gets the language of the centroid with the largest cosine, and is
rejected if it is much further away than labelled texts of its length that took no
part in the clustering. Length is the number of different n-grams, so one word said a
thousand times is a short text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import with_workers, written

DIMENSIONS = 1 << 13
_LETTERS_AT_ONCE = 1 << 20
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str) -> tuple[np.ndarray, int]:
    """Counts of hashed n-grams, and the number of letters."""
    counts, letters = np.zeros(DIMENSIONS, np.int64), 0
    lowered = f" {text.lower()} "
    for start in range(0, len(lowered) - 2, _LETTERS_AT_ONCE):
        codes = np.frombuffer(lowered[start:start + _LETTERS_AT_ONCE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        real = _letters()[codes]
        letters += int(real[1:-1].sum())
        codes = np.where(real, codes, np.uint32(0))
        codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]  # one boundary between words
        if len(codes) < 3:
            continue
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
        for grams in (one[1:-1], two[1:], three):
            counts += np.bincount((grams ^ (grams >> np.uint32(16))) * np.uint32(0x27D4EB2F) >> np.uint32(19), minlength=DIMENSIONS)
    return counts, letters


def packed(text: str) -> bytes | None:
    """The n-grams that a text has (16 bits each), then the logarithms of their counts plus one; none without letters."""
    counts, letters = ngram_counts(text)
    at = np.flatnonzero(counts)
    return at.astype("<u2").tobytes() + (1 + np.log(counts[at])).astype("<f4").tobytes() if letters else None


def unpacked(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(vector) // 6
    return np.frombuffer(vector, "<u2", n), np.frombuffer(vector, "<f4", n, 2 * n)


@dataclass
class LanguageModel:
    """``centroids`` has a column for each entry of ``languages``; ``floors`` the least cosine by the binary length of the number of different n-grams."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is rejected."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0, True
        counts, letters = ngram_counts(text)
        if not letters:
            return UNDETERMINED, 0.0, True
        at = np.flatnonzero(counts)
        vector = (1 + np.log(counts[at])) * self.idf[at]
        cosines = vector @ self.centroids[at] / max(float(np.sqrt(vector @ vector)), 1e-12)
        best = int(np.argmax(cosines))
        score = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], score, bool(score < self.floors[len(at).bit_length()])


def _clustered(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are far from one another."""
    mean = vectors.sum(0)
    centres = [vectors[int(np.argmax(vectors @ mean))]]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[int(np.argmin(np.max(vectors @ np.array(centres).T, axis=1)))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                total = vectors[nearest == c].sum(0)
                centres[c] = total / max(float(np.linalg.norm(total)), 1e-12)
    return centres


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", clusters: int = 4,
          texts_per_language: int = 1000) -> LanguageModel:
    """Fits centroids on at most ``texts_per_language`` labelled texts of each language.

    The texts are those with the smallest hashes of ``key_col``. Each becomes a vector of
    at most 48 KB where it lies, so a task that fits a language never holds its texts. Rows
    without text, letters or language are passed over; with none left, the model rejects everything.
    """
    with_workers(docs.sparkSession)
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                           (F.pmod(F.xxhash64(key_col), F.lit(1 << 30)) / (1 << 30)).alias("place"))
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # one row per language; a share with some room to spare, then the exact bound on what it leaves
    shares = {r["lang"]: min(1.0, 1.3 * texts_per_language / r["n"] + 50 / r["n"])
              for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageModel([], np.zeros((DIMENSIONS, 0)), np.zeros(DIMENSIONS), np.zeros(32))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            batch["whole"] = [packed(t) for t in texts]
            batch["begins"] = [[packed(t[:letters]) for letters in (256, 64, 16, 4)] for t in texts]
            yield batch

    chosen = labelled.where(F.col("place") < share[F.col("lang")]).withColumn("tie", F.xxhash64("text"))
    chosen = chosen.mapInPandas(vectors, "lang string, place double, tie long, whole binary, begins array<binary>").where("whole is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "tie"))
    sample = written(chosen.withColumn("rank", rank).where(F.col("rank") <= texts_per_language))

    def seen_in(group: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(DIMENSIONS, np.int64)
        for vector in group["whole"]:
            seen[unpacked(vector)[0]] += 1
        return pd.DataFrame({"seen": [seen.tolist()], "n": [len(group)]})

    rows = sample.select("lang", "whole").groupBy("lang").applyInPandas(seen_in, "seen array<long>, n long").collect()
    if not rows:
        return LanguageModel([], np.zeros((DIMENSIONS, 0)), np.zeros(DIMENSIONS), np.zeros(32))
    idf = np.log((1 + sum(r["n"] for r in rows)) / (1 + np.sum([r["seen"] for r in rows], axis=0))) + 1

    def matrix(packs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Normalised vectors as rows, and the binary lengths of their numbers of n-grams."""
        rows = np.zeros((len(packs), DIMENSIONS), np.float32)
        lengths = np.zeros(len(packs), np.int64)
        for i, pack in enumerate(packs):
            at, logs = unpacked(pack)
            rows[i, at], lengths[i] = logs * idf[at], len(at).bit_length()
            rows[i] /= np.linalg.norm(rows[i])
        return rows, lengths

    def centres_of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank")
        vectors, lengths = matrix(group["whole"].tolist())
        centres, floors = _clustered(vectors, clusters), np.ones(32)
        apart = np.arange(len(vectors)) % 4 > 0
        if apart.any():
            others = _clustered(vectors[apart], clusters)
            # beginnings show how much short texts vary
            begins = matrix([b for row in group["begins"][~apart] for b in row if b])
            for tried, n in ((vectors[~apart], lengths[~apart]), begins):
                np.minimum.at(floors, n, np.max(tried @ others.T, axis=1))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": centres.tolist(), "floors": [floors.tolist()] * len(centres)})

    fitted = sample.groupBy("lang").applyInPandas(centres_of, "lang string, centre array<float>, floors array<double>").collect()
    fitted.sort(key=lambda r: (r["lang"], r["centre"]))
    floors = np.min([r["floors"] for r in fitted], axis=0) if fitted else np.ones(32)
    # three quarters of the least similarity seen at a length or above; nothing is known of texts shorter than all of these
    seen = np.flatnonzero(floors < 1)
    floors = np.minimum.accumulate(floors[::-1])[::-1] * 0.75
    if len(seen):
        floors[:seen[0]], floors[seen[-1]:] = 0, floors[seen[-1]]
    else:
        floors[:] = 0
    return LanguageModel([r["lang"] for r in fitted], np.array([r["centre"] for r in fitted]).T.reshape(DIMENSIONS, -1), idf, floors)


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """Struct ``lang, score, rejected``; a text that is null or has no letter is ``und``, with score 0, and rejected."""
    @F.pandas_udf("lang string, score double, rejected boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.judge(t) for t in texts.tolist()], columns=["lang", "score", "rejected"])

    return judged.asNondeterministic()(text)  # else a filter on the result would run it twice
