"""Case/control association of single variants, and its combination across groups.

For each group and phenotype a logistic model of the covariates alone is fitted
once, from sums over people that Spark adds up. Every variant is then tested by how
well its calls explain what that model leaves over (a score test), with the
covariates projected out of the calls. Calls stay where their range of variants is;
each range meets a copy of the much smaller table of people.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.tails import chi_square_p
from cohortkit.operators.genotypes import unpacked
from cohortkit.session import ship_package

_CALLS_AT_ONCE = 1 << 23
_MAX_STEPS, _TOLERANCE = 60, 1e-7
PRIOR_DEVIATION = 5.0  # of a covariate's log odds ratio per standard deviation
STATISTICS = "group string, condition string, variant_idx long, n_cases long, n_controls long, alt_freq double, beta double, se double, p double"

# a fitted model: coefficients, inverse information, left-over gradient, cases, controls
Model = tuple[np.ndarray, np.ndarray, np.ndarray, int, int]


def standardised(people: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``keep`` and ``x``: a one and the columns, each less its mean and over its deviation.

    People with a missing covariate are left out; a constant covariate becomes 0.
    """
    whole = people.where(" and ".join(f"`{c}` is not null" for c in columns))
    row = whole.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop))).first()
    scaled = [(F.col(c) - F.lit(row[f"avg_{c}"])) / F.lit(row[f"stddev_pop_{c}"]) if row[f"stddev_pop_{c}"] else F.lit(0.0) for c in columns]
    return whole.select(*keep, F.array(F.lit(1.0), *scaled).alias("x"))


def _chances(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))


def fit_models(people: DataFrame, conditions: list[str]) -> dict[tuple[str, str], Model]:
    """Logistic regression of each condition on ``x`` within each ``group``.

    ``people`` has ``group``, ``x`` and a column per condition: 1, 0 or null. A wide
    normal prior on all coefficients but the first keeps them finite when covariates
    alone tell a few cases from all controls. Each step adds up one row of sums per
    group and condition; a group without a case or a control, and a model that
    doesn't settle, are left out.
    """
    ship_package(people.sparkSession)
    width = len(people.select("x").first()["x"]) if people.limit(1).count() else 0
    prior = np.r_[0, np.full(max(width - 1, 0), PRIOR_DEVIATION**-2)]
    tried: dict[tuple[str, str], np.ndarray] = {}
    done: dict[tuple[str, str], Model] = {}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group, rows in batch.groupby("group"):
                x = np.stack(rows["x"].tolist())
                for condition in conditions:
                    if tried and (group, condition) not in tried:
                        continue
                    y = rows[condition].to_numpy(float)
                    known = ~np.isnan(y)
                    xk, yk = x[known], y[known]
                    mu = _chances(xk, tried.get((group, condition), np.zeros(width)))
                    parts = [(xk * (mu * (1 - mu))[:, None]).T @ xk, xk.T @ (yk - mu), [yk.sum(), len(yk) - yk.sum()]]
                    out.append((group, condition, np.concatenate([np.ravel(p) for p in parts])))
            yield pd.DataFrame(out, columns=["group", "condition", "sums"])

    for _ in range(_MAX_STEPS):
        added = people.mapInPandas(sums, "group string, condition string, sums array<double>").groupBy("group", "condition").agg(
            vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()  # one row per model
        going = {}
        for r in added:
            key, s = (r["group"], r["condition"]), np.array(r["sums"])
            information, gradient, (cases, controls) = s[:width * width].reshape(width, width), s[width * width:-2], s[-2:]
            if not cases or not controls:
                continue
            beta = tried.get(key, np.zeros(width))
            step = np.linalg.pinv(information + np.diag(prior), rcond=1e-12, hermitian=True) @ (gradient - prior * beta)
            if np.abs(step).max() < _TOLERANCE:
                done[key] = (beta, np.linalg.pinv(information, rcond=1e-9, hermitian=True), gradient, int(cases), int(controls))
            else:
                going[key] = beta + step * min(1, 2 / np.abs(step).max())
        if not going:
            break
        tried = going
    return done


def score_tests(records: DataFrame, people: DataFrame, conditions: list[str], n_samples: int, min_maf: float = 0.005,
                variants_per_task: int = 1 << 12) -> DataFrame:
    """Tests every variant within every group for every condition: rows of ``STATISTICS``.

    ``records`` has ``variant_idx`` and packed 2-bit codes of ALT copies of
    ``n_samples``; ``people`` has the ``place`` of a person in each record, and what
    :func:`fit_models` needs. ``beta`` is the log odds ratio per ALT copy, to first
    order. A missing call counts as the group's mean. Variants whose minor allele is
    rarer than ``min_maf`` in a group aren't tested there; ``p`` is null where the
    covariates explain all differences in calls.
    """
    spark = records.sparkSession
    models = fit_models(people, conditions)
    if not models:
        return spark.createDataFrame([], STATISTICS)

    def test(calls: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group, rows in people.groupby("group"):
            own = {c: models[group, c] for c in conditions if (group, c) in models}
            at, x = rows["place"].to_numpy(), np.stack(rows["x"].tolist())
            step = max(1, _CALLS_AT_ONCE // max(len(at), -(-n_samples // 4)))
            for start in range(0, len(calls) if own else 0, step):
                some = calls.iloc[start:start + step]
                g = unpacked(some["record"].tolist(), n_samples)[:, at].astype(np.float32)
                missing = g == 3
                g[missing] = 0
                called = (~missing).sum(1)
                mean = g.sum(1, dtype=float) / np.maximum(called, 1)
                g += missing * mean[:, None].astype(np.float32)
                common = (called > 0) & (np.minimum(mean, 2 - mean) / 2 >= min_maf)
                g, ids, frequency = g[common], some["variant_idx"].to_numpy()[common], mean[common] / 2
                for condition, (beta, inverse, gradient, cases, controls) in own.items():
                    y = rows[condition].to_numpy(float)
                    known = ~np.isnan(y)
                    mu = _chances(x, beta)
                    w, rest = np.where(known, mu * (1 - mu), 0), np.where(known, y - mu, 0)
                    with_x = g @ (x * w[:, None])
                    score = g @ rest - with_x @ (inverse @ gradient)
                    total = (g * g) @ w
                    spread = total - np.einsum("ij,jk,ik->i", with_x, inverse, with_x)
                    spread = np.where(spread > 1e-6 * total, spread, np.nan)
                    out.append(pd.DataFrame({"group": group, "condition": condition, "variant_idx": ids, "n_cases": cases, "n_controls": controls,
                                             "alt_freq": frequency, "beta": score / spread, "se": 1 / np.sqrt(spread)}))
        return pd.concat(out) if out else pd.DataFrame(columns=["group", "condition", "variant_idx", "n_cases", "n_controls", "alt_freq", "beta", "se"])

    ranged = records.withColumn("range", F.floor(F.col("variant_idx") / variants_per_task))
    ranges = F.array(*map(F.lit, sorted(r["range"] for r in ranged.select("range").distinct().toLocalIterator())))
    copies = people.withColumn("range", F.explode(ranges.cast("array<bigint>")))  # equal keys only meet if their types are equal, too
    found = ranged.groupBy("range").cogroup(copies.groupBy("range")).applyInPandas(test, STATISTICS.removesuffix(", p double"))
    z = F.col("beta") / F.col("se")
    defined = [F.when(~F.isnan("se"), F.col(c)).alias(c) for c in ("beta", "se")]
    return found.select("group", "condition", "variant_idx", "n_cases", "n_controls", "alt_freq", *defined, chi_square_p(z * z, F.lit(1)).alias("p"))


def combined(results: DataFrame) -> DataFrame:
    """Pools the effects of groups on the same site, each weighed by the inverse of its variance.

    ``results`` has ``group, condition, chrom, pos, ref, alt, beta, se``. Groups may
    name the two alleles in either order; the pooled ``beta`` is that of ``alt``, the
    allele that sorts last. ``q_p`` is small where groups differ more than chance
    allows, and ``i2`` is the share of the differences that chance doesn't explain.
    Results without a standard error don't count.
    """
    known = results.where("se > 0").select(
        "condition", "chrom", "pos", F.least("ref", "alt").alias("ref"), F.greatest("ref", "alt").alias("alt"),
        F.when(F.col("ref") < F.col("alt"), F.col("beta")).otherwise(-F.col("beta")).alias("beta"), (1 / (F.col("se") * F.col("se"))).alias("w"))
    b, w = F.col("beta"), F.col("w")
    sums = known.groupBy("condition", "chrom", "pos", "ref", "alt").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("w").alias("w"), F.sum(b * w).alias("bw"), F.sum(b * b * w).alias("bbw"))
    pooled = F.col("bw") / w
    q = F.greatest(F.col("bbw") - F.col("bw") * pooled, F.lit(0.0))
    df = F.col("n_groups") - 1
    return sums.select(
        "condition", "chrom", "pos", "ref", "alt", "n_groups", pooled.alias("beta"), (1 / F.sqrt(w)).alias("se"),
        chi_square_p(F.col("bw") * pooled, F.lit(1)).alias("p"), q.alias("q"), chi_square_p(q, df).alias("q_p"),
        F.when(df > 0, F.greatest(F.coalesce(F.try_divide(q - df, q), F.lit(0.0)), F.lit(0.0))).alias("i2"))
