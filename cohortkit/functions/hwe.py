"""Two-sided exact Hardy-Weinberg test (Wigginton, Cutler and Abecasis, 2005).

With ``n`` called genotypes and ``k`` copies of the minor allele, the
heterozygote count ``x`` (same parity as ``k``) has probability proportional
to ``2^x / (x! a! (n - x - a)!)`` with ``a = (k - x) / 2``.  The p-value is
the total probability of all ``x`` whose probability is not above that of
the observed count (relative tie margin 1e-9), with no mid-p correction.

Consecutive weights differ by the ratio ``4 a b / ((x + 1)(x + 2))``, so the
log weights are a cumulative sum of logs and the sums are taken with
log-sum-exp: p-values far below 1e-300 still give a finite ``-log10 p``.
Chi-square approximations are useless at the 1e-30 limits QC uses.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIE_MARGIN = 1e-9


def hwe_log_p(hom_ref: int, het: int, hom_alt: int) -> float:
    """Natural log of the exact two-sided p-value; 0.0 (p = 1) without calls."""
    n = int(hom_ref) + int(het) + int(hom_alt)
    if n <= 0:
        return 0.0
    k = min(2 * int(hom_ref) + int(het), 2 * int(hom_alt) + int(het))
    x = np.arange(k % 2, k + 1, 2, dtype=np.float64)
    a = (k - x) / 2.0
    b = n - x - a
    steps = np.log(4.0 * a[:-1] * b[:-1]) - np.log((x[:-1] + 1.0) * (x[:-1] + 2.0))
    logw = np.concatenate(([0.0], np.cumsum(steps)))
    obs = logw[(int(het) - k % 2) // 2]
    top = logw.max()
    total = top + math.log(np.exp(logw - top).sum())
    keep = logw <= obs + math.log1p(TIE_MARGIN)
    sel = logw[keep]
    low = sel.max()
    part = low + math.log(np.exp(sel - low).sum())
    return min(0.0, part - total)


def hwe_p(hom_ref: int, het: int, hom_alt: int) -> float:
    return math.exp(hwe_log_p(hom_ref, het, hom_alt))


def hwe_frame(hom_ref: pd.Series, het: pd.Series, hom_alt: pd.Series) -> pd.DataFrame:
    """Vectorised over a batch; repeated count triples are computed once."""
    cache: dict[tuple[int, int, int], float] = {}
    logs = np.empty(len(het), dtype=np.float64)
    for i, key in enumerate(zip(hom_ref.fillna(0).astype("int64"), het.fillna(0).astype("int64"),
                                hom_alt.fillna(0).astype("int64"))):
        v = cache.get(key)
        if v is None:
            v = cache[key] = hwe_log_p(*key)
        logs[i] = v
    return pd.DataFrame({"hwe_p": np.exp(logs), "neg_log10_p": np.maximum(-logs / math.log(10.0), 0.0)})


HWE_SCHEMA = T.StructType([
    T.StructField("hwe_p", T.DoubleType()),
    T.StructField("neg_log10_p", T.DoubleType()),
])


@F.pandas_udf(HWE_SCHEMA)
def hwe_udf(hom_ref: pd.Series, het: pd.Series, hom_alt: pd.Series) -> pd.DataFrame:
    return hwe_frame(hom_ref, het, hom_alt)


@lru_cache(2)
def _log_factorials(n: int) -> np.ndarray:
    return np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1, dtype=np.longdouble)))))


def x_hwe_log_p(hom_ref: int, het: int, hom_alt: int, male_ref: int, male_alt: int) -> float:
    """Natural log of the exact p-value on X over females and males (Graffelman and Weir, 2016).

    Outcomes share the numbers of females, males and ALT alleles. For a given
    number of ALT males the weights rise and then fall with the heterozygous
    females, so those not above the observed weight are two tails, summed from
    their inner ends until further terms no longer change the sum.
    """
    n_f, n_m, alleles = hom_ref + het + hom_alt, male_ref + male_alt, 2 * hom_alt + het + male_alt
    log_f, log_2 = _log_factorials(2 * n_f + n_m), np.log(np.longdouble(2))

    def log_weight(alt_males: np.ndarray, hets: np.ndarray) -> np.ndarray:
        homs = (alleles - alt_males - hets) // 2
        return (hets * log_2 - log_f[n_f - hets - homs] - log_f[hets] - log_f[homs]
                - log_f[n_m - alt_males] - log_f[alt_males])

    observed = log_weight(np.array([male_alt]), np.array([het]))[0]
    limit = observed + math.log1p(TIE_MARGIN)
    males = np.arange(max(0, alleles - 2 * n_f), min(n_m, alleles) + 1)
    in_females = alleles - males
    # all outcomes with so many ALT males together; those that cannot change the sum are passed over
    together = (log_f[2 * n_f] - log_f[in_females] - log_f[2 * n_f - in_females] - log_f[n_f]
                - log_f[n_m - males] - log_f[males])
    males = males[together > observed - 45 - math.log(len(males))]
    in_females = alleles - males
    least = in_females % 2
    last = (np.minimum(in_females, 2 * n_f - in_females) - least) // 2

    def first_step(holds, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest step from ``low`` on that ``holds``, else ``high``; it holds for all later steps too."""
        while (low < high).any():
            middle = (low + high) // 2
            yes = holds(middle)
            low, high = np.where(yes | (low >= high), low, middle + 1), np.where(yes, middle, high)
        return high

    def weight_at(step: np.ndarray) -> np.ndarray:
        return log_weight(males, least + 2 * np.clip(step, 0, last))

    top = first_step(lambda k: weight_at(k + 1) <= weight_at(k), np.zeros_like(last), last)
    right = first_step(lambda k: weight_at(k) <= limit, top, last + 1)
    left = first_step(lambda k: weight_at(k) > limit, np.zeros_like(last), top) - 1
    left = np.where(right == top, top - 1, left)
    total = np.longdouble(0)
    for step, move in ((left, -1), (right, 1)):
        at = np.flatnonzero((step >= 0) & (step <= last))
        while len(at):
            terms = np.exp(log_weight(males[at], least[at] + 2 * step[at]) - observed)
            total += terms.sum()
            step[at] += move
            at = at[(terms > 1e-20) & (step[at] >= 0) & (step[at] <= last[at])]
    everything = log_f[2 * n_f + n_m] - log_f[alleles] - log_f[2 * n_f + n_m - alleles] - log_f[n_f] - log_f[n_m]
    return min(0.0, float(observed - everything + np.log(total)))


@F.pandas_udf(T.DoubleType())
def x_hwe_udf(hom_ref: pd.Series, het: pd.Series, hom_alt: pd.Series, male_ref: pd.Series, male_alt: pd.Series) -> pd.Series:
    logs = [x_hwe_log_p(*map(int, counts)) for counts in zip(hom_ref, het, hom_alt, male_ref, male_alt)]
    return pd.Series([math.exp(x) if x > math.log(1e-300) else 0.0 for x in logs], dtype="float64")
