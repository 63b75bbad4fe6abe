"""Scores documents by how much more they read like a target corpus than like the corpus at large.

Two n-gram models are counted from all documents: one from the target documents,
one from everything. They share one vocabulary, order and smoothing, and the
background's counts are scaled to the target's size, so that neither gains from
having seen more text. A document's score is the mean difference of the two
losses per token; lower means closer to the target.

Tokens are the 16-bit units of UTF-16 text: one for almost every character in use,
two for the others. So every character of every script counts as itself, and
four tokens fit in one 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import with_workers, written

ORDER = 4
UNITS = 1 << 16
START = 0xFFFF  # stands before a text; no character has this number
_CHARACTERS_AT_ONCE = 1 << 20
_GRAMS_AT_ONCE = 1 << 21
_RARE_AT_ONCE = 100_000
HELD = 1 << 19  # n-grams whose losses every worker holds
PARTS = "key string, texts long, tokens long, target double, background double, gram long, n long"


def grams(text: str) -> Iterator[np.ndarray]:
    """The n-gram that ends at each token of ``text`` in lower case, its last token in the lowest bits; a part at a time."""
    before = np.full(ORDER - 1, START, np.uint64)
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        part = text[start:start + _CHARACTERS_AT_ONCE].lower().encode("utf-16-le", "surrogatepass")
        units = np.concatenate([before, np.frombuffer(part, np.uint16).astype(np.uint64)])
        n = len(units) - ORDER + 1
        out = np.zeros(n, np.uint64)
        for i in range(ORDER):
            out = (out << np.uint64(16)) | units[i:i + n]
        yield out.view(np.int64)
        before = units[n:]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of many texts with their counts, added up whenever enough have gathered."""
    waiting, size = [], 0
    for batch in batches:
        for text in batch["text"].tolist():
            for part in grams(text):
                waiting.append(part)
                size += len(part)
                if size >= _GRAMS_AT_ONCE:
                    yield pd.DataFrame(dict(zip(("gram", "n"), np.unique(np.concatenate(waiting), return_counts=True))))
                    waiting, size = [], 0
    if waiting:
        yield pd.DataFrame(dict(zip(("gram", "n"), np.unique(np.concatenate(waiting), return_counts=True))))


def _rare_rows(found: list[tuple[str, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    keys, own, n = zip(*found)
    return pd.DataFrame({"key": np.repeat(np.array(keys, object), [len(g) for g in own]), "texts": 0, "tokens": 0, "target": 0.0, "background": 0.0,
                         "gram": np.concatenate(own), "n": np.concatenate(n)})


def _last(gram: str, tokens: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * tokens) - 1)) if tokens < ORDER else F.col(gram)


def losses(texts: DataFrame, wanted: DataFrame, weight: float = 5.0) -> DataFrame:
    """``gram, n, target, background``: the loss in nats of the last token of every n-gram, in both models.

    Each order is smoothed towards the one below it, and single tokens towards an
    even chance for all of them. ``n`` is the count in ``texts``.
    """
    models = ("target", "background")
    found = [d.mapInPandas(_counted, "gram long, n long").select(
        "gram", *(F.col("n").alias(m) if m == own else F.lit(0).cast("bigint").alias(m) for m in models)) for own, d in zip(models, (wanted, texts))]
    counts = written(found[0].unionByName(found[1]).groupBy("gram").agg(*(F.sum(m).alias(m) for m in models)))
    totals = counts.agg(*(F.sum(m).alias(m) for m in models)).first()
    scale = {"target": 1.0, "background": (totals["target"] or 0) / (totals["background"] or 1)}

    # a context has at most one row per token, so no window is larger than that
    context = Window.partitionBy("context")
    chances = None
    for tokens in range(1, ORDER + 1):
        level = counts.groupBy(_last("gram", tokens).alias("gram")).agg(*(F.sum(m).alias(m) for m in models)) if tokens < ORDER else counts
        level = level.withColumn("context", F.shiftrightunsigned("gram", 16)).select(
            "gram", *((F.col(m) * scale[m]).alias(m) for m in models), *((F.sum(m).over(context) * scale[m]).alias(f"{m}_seen") for m in models),
            F.col("background").alias("n"))
        if chances is None:
            level = level.select("*", *(F.lit(1 / UNITS).alias(f"{m}_below") for m in models))
        else:
            below = chances.select(F.col("gram").alias("shorter"), *(F.col(m).alias(f"{m}_below") for m in models))
            level = level.withColumn("shorter", _last("gram", tokens - 1)).join(below, "shorter")
        chances = level.select("gram", "n", *(((F.col(m) + weight * F.col(f"{m}_below")) / (F.col(f"{m}_seen") + weight)).alias(m) for m in models))
    return written(chances.select("gram", "n", *((-F.log(m)).alias(m) for m in models)))


def score_documents(docs: DataFrame, target: DataFrame, text_col: str = "text", result: str = "lm_score", held: int = HELD) -> DataFrame:
    """Adds the struct ``result`` (``tokens, target_loss, background_loss, difference``).

    The background model counts every document of ``docs``, the target model every
    one of ``target``, which has the same text column and whose texts are among those of
    ``docs``. The losses are means in nats per token; a null or empty text has no
    tokens and null losses. An empty target gives every token the same loss.
    Repeated rows count as often as they occur and get equal scores. An existing column ``result`` is replaced.

    The models grow with the corpus, so they stay Spark tables. Workers hold the losses of the ``held``
    most frequent n-grams only; a document's other n-grams meet theirs in a join.
    """
    spark = docs.sparkSession
    with_workers(spark)
    text = F.col(f"`{text_col}`")
    texts, wanted = (d.select(text.alias("text")).where("text != ''") for d in (docs, target))
    model = losses(texts, wanted)
    frequent = model.orderBy(F.desc("n"), "gram").limit(held)
    known = frequent.toPandas().sort_values("gram")  # at most ``held`` rows
    shared = spark.sparkContext.broadcast([known[c].to_numpy() for c in ("gram", "target", "background")])

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, *tables = shared.value
        for batch in batches:
            rows, rare, waiting = [], [], 0
            for key, whole in zip(batch["key"].tolist(), batch["text"].tolist()):
                tokens, sums = 0, np.zeros(2)
                for part in grams(whole):
                    found, n = np.unique(part, return_counts=True)
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    hit = own[at] == found
                    tokens += len(part)
                    sums += [float(t[at[hit]] @ n[hit]) for t in tables]
                    rare.append((key, found[~hit], n[~hit]))
                    waiting += len(found) - int(hit.sum())
                    if waiting >= _RARE_AT_ONCE:
                        yield _rare_rows(rare)
                        rare, waiting = [], 0
                rows.append((key, 1, tokens, *sums))
            if waiting:
                yield _rare_rows(rare)
            out = pd.DataFrame(rows, columns=["key", "texts", "tokens", "target", "background"])
            yield out.assign(gram=pd.array([None] * len(out), "Int64"), n=pd.array([None] * len(out), "Int64"))

    # equal texts share a key: their sums are added up and divided by their number
    parts = written(texts.select(F.md5(F.col("text").cast("binary")).alias("key"), "text").mapInPandas(looked_up, PARTS))
    whole = parts.where("gram is null").select("key", "texts", "tokens", "target", "background")
    rare = parts.where("gram is not null").groupBy("key", "gram").agg(F.sum("n").alias("times")).join(model, "gram").select(
        "key", F.lit(0).cast("bigint").alias("texts"), F.lit(0).cast("bigint").alias("tokens"), *((F.col("times") * F.col(m)).alias(m) for m in ("target", "background")))
    sums = whole.unionByName(rare).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("texts", "tokens", "target", "background")))
    scores = sums.select(F.col("key").alias("__text_key"), F.struct(
        (F.col("tokens") / F.col("texts")).cast("bigint").alias("tokens"), (F.col("target") / F.col("tokens")).alias("target_loss"),
        (F.col("background") / F.col("tokens")).alias("background_loss"),
        ((F.col("target") - F.col("background")) / F.col("tokens")).alias("difference")).alias("__score"))
    none = F.struct(F.lit(0).cast("bigint").alias("tokens"), *(F.lit(None).cast("double").alias(c) for c in ("target_loss", "background_loss", "difference")))
    keyed = docs.withColumn("__text_key", F.md5(text.cast("binary"))).join(scores, "__text_key", "left")
    return keyed.withColumn(result, F.coalesce("__score", none)).drop("__text_key", "__score")
