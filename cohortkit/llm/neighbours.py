"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves the space by planes between two random vectors until few are left.
A query looks into the leaves of all trees, nearest across the planes first, until they
hold enough candidates. How many are enough is measured in every run: some queries are
compared with all vectors, which shows how far the others must look. Queries and
vectors meet by leaf and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import with_workers, written


@dataclass
class Tree:
    """Node i splits by ``planes[i]`` at ``offsets[i]`` into ``below[i]``; negative entries are leaves, -1 - leaf."""

    planes: np.ndarray
    offsets: np.ndarray
    below: np.ndarray
    sizes: np.ndarray  # sampled vectors in each leaf


def grow(vectors: np.ndarray, leaf_size: int, random: np.random.Generator) -> Tree:
    planes, offsets, below, sizes = [], [], [], []

    def split(rows: np.ndarray) -> int:
        if len(rows) > leaf_size:
            for _ in range(5):
                a, b = vectors[random.choice(rows, 2, replace=False)]
                sides = vectors[rows] @ (plane := a - b)
                middle = float(np.median(sides))
                high = sides > middle
                if high.any():
                    node = len(planes)
                    planes.append(plane / np.linalg.norm(plane))
                    offsets.append(middle / np.linalg.norm(plane))
                    below.append([0, 0])
                    below[node] = [split(rows[~high]), split(rows[high])]
                    return node
        sizes.append(len(rows))
        return -len(sizes)

    split(np.arange(len(vectors)))
    width = vectors.shape[1]
    return Tree(np.array(planes, np.float32).reshape(-1, width), np.array(offsets, np.float32), np.array(below, np.int64).reshape(-1, 2), np.array(sizes))


class Forest:
    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        random = np.random.default_rng(seed)
        self.trees = [grow(vectors, leaf_size, random) for _ in range(trees)]
        self.first_leaf = np.cumsum([0] + [len(t.sizes) for t in self.trees])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.trees)), np.int64)
        for k, tree in enumerate(self.trees):
            node = np.zeros(len(vectors), np.int64) if len(tree.planes) else np.full(len(vectors), -1)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                high = np.einsum("ij,ij->i", vectors[inner], tree.planes[at]) > tree.offsets[at]
                node[inner] = tree.below[at, high.astype(np.int64)]
            out[:, k] = self.first_leaf[k] - 1 - node
        return out

    def by_distance(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, all leaves by their squared distances across planes, and how many sampled vectors they hold up to each."""
        gaps = np.zeros((self.first_leaf[-1], len(vectors)), np.float32)
        for first, tree in zip(self.first_leaf, self.trees):
            margins = tree.planes @ vectors.T - tree.offsets[:, None]
            inner = np.zeros_like(margins)
            for node, (margin, below) in enumerate(zip(margins, tree.below)):  # a node comes before those below it
                across = inner[node] + margin * margin
                for child, near in zip(below, (margin <= 0, margin > 0)):
                    (inner if child >= 0 else gaps)[child if child >= 0 else first - 1 - child] = np.where(near, inner[node], across)
        order = np.argsort(gaps.T, axis=1, kind="stable")
        return order, np.cumsum(np.concatenate([t.sizes for t in self.trees])[order], axis=1)


def nearest(vectors: DataFrame, queries_every: int = 50, neighbours: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = 12, leaf_size: int = 100, candidates: int = 25_000, sample_rows: int = 50_000, seed: int = 11, recall: float = 0.93) -> DataFrame:
    """The nearest rows to every row whose identifier is divisible by ``queries_every``.

    Returns ``query_id, rank, vec_id, score``: up to ``neighbours`` other rows by
    descending cosine, ties to the smaller identifier. Rows with a null
    identifier, or a vector that is null, empty, all zero or holds null or
    non-finite numbers take no part; vectors are compared with those of their
    own length. The trees are fitted on at most about ``sample_rows`` distinct
    vectors taken by hash, and every row is indexed. A query looks into leaves that
    hold ``candidates`` vectors or more, all of them in a small table, and into as many more as it takes to
    find the share ``recall`` of the true neighbours of some queries, whatever the table's size. Equal vectors are searched as
    one and keep their smallest identifiers, which are the only ones that can be reported.
    """
    spark = vectors.sparkSession
    with_workers(spark)
    values = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.where(usable & F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), values.alias("vector"))
    kept = neighbours + 1  # one may be the query itself
    # vectors travel as they are stored; all arithmetic on them is in double precision
    number = "<f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "<f8"

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = pd.DataFrame({"id": batch["id"], "vector": [np.asarray(v, number).tobytes() for v in batch["vector"]]})
            packed["query"] = packed["id"] % queries_every == 0
            groups = packed.sort_values("id").groupby("vector", sort=False)
            yield pd.DataFrame({"vector": list(groups.groups), "ids": list(groups["id"].apply(lambda i: i.head(kept).tolist())), "query": list(groups["query"].any())})

    # a batch gives a vector at most once, with a few identifiers, so a very common vector stays small
    distinct = rows.mapInPandas(smallest, "vector binary, ids array<long>, query boolean").groupBy("vector").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, kept).alias("ids"), F.max("query").alias("query"))
    distinct = written(distinct.withColumns({"key": F.element_at("ids", 1), "width": F.length("vector") / int(number[-1])}))
    found = []
    # one row per vector length, in practice a single one
    for width, total in sorted((int(r["width"]), r["n"]) for r in distinct.groupBy("width").agg(F.count("*").alias("n")).collect()):
        same = distinct.where(F.col("width") == width)
        sample = same.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, sample_rows / total)))).select("vector").collect()
        fitted = np.array([np.frombuffer(r[0], number) for r in sample] or [np.ones(width)], np.float64)
        fitted = (fitted / np.linalg.norm(fitted, axis=1, keepdims=True)).astype(np.float32)
        forest, enough = Forest(fitted, trees, leaf_size, seed), candidates * len(fitted) / total
        if enough < trees * len(fitted):
            enough = max(enough, _enough(same, forest, recall, kept, number))
        found.append(_searched(same, forest, fitted, enough, kept, number))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    # the same vector may be met in several trees
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    matches = matches.groupBy("query", "key").agg(F.max("score").alias("score"), F.first("ids").alias("ids")).withColumn("place", best).where(F.col("place") <= kept)
    by_key = matches.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))  # at most `kept` entries
    queries = rows.where(F.col("id") % queries_every == 0).select(F.col("id").alias("query_id"), "vector")
    pack = F.pandas_udf(lambda v: v.map(lambda x: np.asarray(x, number).tobytes()), "binary")
    queries = queries.select("query_id", pack("vector").alias("vector")).join(distinct.where("query").select("vector", F.col("key").alias("query")), "vector")
    listed = queries.join(by_key, "query").select("query_id", F.explode("near").alias("near")).select("query_id", "near.score", F.explode("near.ids").alias("vec_id"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return listed.where("vec_id != query_id").withColumn("rank", order).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _units(vectors: pd.Series, number: str) -> np.ndarray:
    values = np.array([np.frombuffer(v, number) for v in vectors], np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True) if len(values) else values


def _enough(distinct: DataFrame, forest: Forest, recall: float, kept: int, number: str, probes: int = 400) -> float:
    """How many sampled vectors a query's leaves must hold to have the share ``recall`` of its nearest vectors.

    ``probes`` queries, taken by hash, are compared with every vector.
    """
    asked = distinct.where("query").orderBy(F.xxhash64("vector")).limit(probes).select("key", "vector").toPandas()
    if asked.empty:
        return 0
    units = _units(asked["vector"], number)
    shared = distinct.sparkSession.sparkContext.broadcast(units)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame([], columns=["probe", "key", "score", "vector"])
        for batch in batches:
            if batch.empty:
                continue
            cosines = shared.value @ _units(batch["vector"], number).T
            top = np.argpartition(-cosines, min(kept, len(batch)) - 1, axis=1)[:, :kept]
            found = batch.iloc[top.ravel()].assign(probe=np.repeat(np.arange(len(top)), top.shape[1]), score=np.take_along_axis(cosines, top, 1).ravel())
            best = (pd.concat([best, found]) if len(best) else found).sort_values("score", ascending=False).groupby("probe").head(kept)
        yield best[["probe", "key", "score", "vector"]]

    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "key"))
    near = distinct.select("key", "vector").mapInPandas(compared, "probe int, key long, score double, vector binary")
    near = near.withColumn("place", place).where(F.col("place") <= kept).select("probe", "key", "vector").toPandas()
    near = near[near["key"].to_numpy() != asked["key"].to_numpy()[near["probe"]]]
    if near.empty:
        return 0
    order, held = forest.by_distance(units.astype(np.float32))
    held = np.take_along_axis(held, np.argsort(order, axis=1), 1)  # by leaf
    leaves = forest.leaves(_units(near["vector"], number).astype(np.float32))
    return float(np.quantile(held[near["probe"].to_numpy()[:, None], leaves].min(1), recall, method="higher"))


def _searched(distinct: DataFrame, forest: Forest, fitted: np.ndarray, candidates: float, kept: int, number: str) -> DataFrame:
    """``query, key, ids, score`` of the best vectors, at most ``kept``, for each query in each leaf.

    A vector further from a query than ``kept`` of the ``fitted`` ones cannot be among its best and is left out.
    """
    shared = distinct.sparkSession.sparkContext.broadcast((forest, fitted))
    schema = "leaf long, query boolean, key long, ids array<long>, vector binary, least double"

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, fitted = shared.value
        for batch in batches:
            unit = _units(batch["vector"], number).astype(np.float32)
            leaves = forest.leaves(unit)
            for k in range(leaves.shape[1]):
                yield pd.DataFrame({"leaf": leaves[:, k], "query": False, "key": batch["key"], "ids": batch["ids"], "vector": batch["vector"], "least": 0.0})
            queries = np.flatnonzero(batch["query"])
            for start in range(0, len(queries), 100):
                part = queries[start:start + 100]
                order, held = forest.by_distance(unit[part])
                counts = np.minimum((held < candidates).sum(1) + 1, held.shape[1])
                least = np.partition(unit[part] @ fitted.T, -kept, axis=1)[:, -kept] - 1e-5 if len(fitted) >= kept else np.full(len(part), -2.0)
                rows = np.repeat(part, counts)
                yield pd.DataFrame({"leaf": np.concatenate([o[:n] for o, n in zip(order, counts)]), "query": True, "key": batch["key"].to_numpy()[rows],
                                    "ids": [[]] * len(rows), "vector": batch["vector"].to_numpy()[rows], "least": np.repeat(least, counts).astype(np.float64)})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf, keys, asked, least = None, None, None, None
        for batch in batches:
            units = _units(batch["vector"], number)
            column, is_query, key, ids, bound = (batch[c].to_numpy() for c in ("leaf", "query", "key", "ids", "least"))
            starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]]) if len(column) else []
            out = [pd.DataFrame([], columns=["query", "key", "ids", "score"])]
            for a, b in zip(starts, [*starts[1:], len(column)]):
                first = a + int(is_query[a:b].sum())  # a leaf's queries come before its vectors
                if column[a] != leaf:
                    leaf, keys, asked, least = column[a], key[a:first], units[a:first], bound[a:first]
                elif first > a:
                    keys, asked, least = np.r_[keys, key[a:first]], np.r_[asked, units[a:first]], np.r_[least, bound[a:first]]
                if first == b:
                    continue
                at_once = max(1, 2_000_000 // (b - first))
                for start in range(0, len(keys), at_once):
                    cosines = asked[start:start + at_once] @ units[first:b].T
                    q, i = np.nonzero(cosines >= least[start:start + at_once, None])
                    # equal scores go by identifier, so ties at the edge need the whole order
                    order = np.lexsort((key[first + i], -cosines[q, i], q))
                    q, i = q[order], i[order]
                    best = np.arange(len(q)) - np.searchsorted(q, q) < kept
                    q, i = q[best], i[best]
                    if len(q):
                        out.append(pd.DataFrame({"query": keys[start + q], "key": key[first + i], "ids": ids[first + i], "score": cosines[q, i]}))
            yield pd.concat(out[1:] or out)

    index = distinct.select("vector", "ids", "query", "key").mapInPandas(placed, schema)
    index = index.repartition("leaf").sortWithinPartitions("leaf", F.desc("query"))
    return index.mapInPandas(compared, "query long, key long, ids array<long>, score double")
