"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import discard, written


class Forest:
    """Union-find over the links one task sees; keeps only links that join two trees."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (p := parent.get(top, top)) != top:
            top = p
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def joins(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def spanning_links(a: np.ndarray, b: np.ndarray, forest: Forest) -> pd.DataFrame:
    kept = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if forest.joins(x, y)]
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``); the component is its smallest node.

    Each round links the larger neighbours of every node to the smallest one
    nearby, then the smaller ones likewise, until every component is a star.
    The number of rounds grows with the logarithm of the longest path, and a
    node with very many neighbours is only ever a grouping key with a partial
    minimum and one side of a join that adaptive execution may split.
    """
    def thinned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for batch in batches:
            yield spanning_links(batch["a"].to_numpy(), batch["b"].to_numpy(), forest)

    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = written(links.select(low, high).where("a < b").mapInPandas(thinned, "a long, b long"))
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links_up = both.where("b > a").join(nearest, "a").select(F.col("low").alias("a"), "b")
        nearest = links_up.groupBy("b").agg(F.min("a").alias("low"))
        links_down = links_up.join(nearest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        after = written(links_down.union(nearest.select(F.col("low").alias("a"), "b")).where("a < b").distinct())
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        discard(links)
        links = after
        if now == state:
            break
        state = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
