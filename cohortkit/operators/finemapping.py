"""Credible sets: which variants of an associated region are likely to cause the association.

A region's effects are a sum of a few single effects, each of one variant that isn't
known. Every single effect is fitted in turn to what the others leave over, given the
correlations between the variants, until none changes (the sum of single effects
model of Wang and others, 2020, on test statistics).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.genotypes import unpacked
from cohortkit.session import ship_package

SETS = "credible_set long, variant_idx long, inclusion double, n_in_set long, least_correlation double"


def single_effects(z: np.ndarray, correlations: np.ndarray, effects: int = 5, steps: int = 200) -> np.ndarray:
    """A row per effect that the data support: the chance of each variant to be the one behind it."""
    chances = np.full((effects, len(z)), 1 / len(z))
    means, prior = np.zeros((effects, len(z))), np.full(effects, 25.0)
    for _ in range(steps):
        before = chances.copy()
        for k in range(effects):
            left = z - correlations @ (means.sum(0) - means[k])
            shrink = prior[k] / (1 + prior[k])
            support = 0.5 * left**2 * shrink
            weight = np.exp(support - support.max())
            chances[k] = weight / weight.sum()
            evidence = support.max() + np.log(weight.mean()) - 0.5 * np.log1p(prior[k])
            if evidence < 0 and prior[k]:  # no better than no effect at all
                prior[k], chances[k], means[k] = 0, 1 / len(z), 0
                continue
            means[k] = chances[k] * shrink * left
            prior[k] = float(chances[k] @ ((shrink * left) ** 2 + shrink)) if prior[k] else 0
        if np.abs(chances - before).max() < 1e-6:
            break
    return chances[prior > 0]


def credible_sets(z: np.ndarray, correlations: np.ndarray, coverage: float = 0.95, purity: float = 0.5) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Smallest sets that hold each effect's variant with chance ``coverage``: members, their chances, and their least absolute correlation.

    A set whose members are less correlated than ``purity`` says nothing about where the effect lies, and is left out.
    """
    found: dict[tuple, tuple[np.ndarray, np.ndarray, float]] = {}
    for chance in single_effects(z, correlations):
        order = np.argsort(-chance, kind="stable")
        members = order[: int(np.searchsorted(np.cumsum(chance[order]), coverage)) + 1]
        least = float(np.abs(correlations[np.ix_(members, members)]).min())
        if least >= purity:
            found.setdefault(tuple(sorted(members)), (members, chance[members], least))
    return list(found.values())


def regions(results: DataFrame, limit: float, reach: int) -> DataFrame:
    """Results with ``z`` that lie within ``reach`` bases of one with ``p`` at most ``limit``, with the ``region`` they belong to.

    Regions of a group and condition that touch are one; ``region`` is where its first signal lies.
    """
    keys = ["group", "condition", "chrom"]
    by_pos = Window.partitionBy(*keys).orderBy("pos")
    signals = results.where(F.col("p") <= limit).select(*keys, "pos").distinct()
    apart = F.coalesce(F.col("pos") - F.lag("pos").over(by_pos) > 2 * reach, F.lit(True))
    signals = signals.withColumn("n", apart.cast("int")).withColumn("n", F.sum("n").over(by_pos))
    spans = signals.groupBy(*keys, "n").agg(F.min("pos").alias("region"), F.max("pos").alias("last")).drop("n")
    tested = results.where("se > 0").select(*keys, "pos", "variant_idx", (F.col("beta") / F.col("se")).alias("z"))
    return tested.join(spans, keys).where(F.col("pos").between(F.col("region") - reach, F.col("last") + reach)).drop("last", "pos")


def fine_map(located: DataFrame, records: DataFrame, people: DataFrame, n_samples: int) -> DataFrame:
    """Credible sets of every region that :func:`regions` finds: ``group, condition, chrom, region`` and ``SETS``.

    Correlations are those of the calls of the group's ``people`` (``group``,
    ``place`` in each record); a missing call counts as the mean. A region is one
    task, whose size its reach bounds.
    """
    ship_package(located.sparkSession)
    keys = ["group", "condition", "chrom", "region"]
    schema = f"group string, condition string, chrom string, region long, {SETS}"

    def sets_of(key: tuple, calls: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
        calls = calls.sort_values("variant_idx")
        g = unpacked(calls["record"].tolist(), n_samples)[:, people["place"].to_numpy()].astype(np.float32) if len(calls) else np.empty((0, 0))
        out = []
        if len(g):
            g[g == 3] = np.nan
            g = np.nan_to_num(g - np.nanmean(g, axis=1, keepdims=True))
            g /= np.maximum(np.linalg.norm(g, axis=1, keepdims=True), 1e-12)
            ids = calls["variant_idx"].to_numpy()
            for i, (members, chances, least) in enumerate(credible_sets(calls["z"].to_numpy(), (g @ g.T).astype(float))):
                out += [(*key, i + 1, int(ids[m]), float(c), len(members), least) for m, c in zip(members, chances)]
        return pd.DataFrame(out, columns=[*keys, "credible_set", "variant_idx", "inclusion", "n_in_set", "least_correlation"])

    of_region = located.select(keys).distinct().join(people.select("group", "place").distinct(), "group")
    of_region = of_region.select(*(F.col(k).alias(f"in_{k}") for k in keys), "place")
    return located.join(records, "variant_idx").groupBy(keys).cogroup(of_region.groupBy(*(f"in_{k}" for k in keys))).applyInPandas(sets_of, schema)
