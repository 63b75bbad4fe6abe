"""Tail probabilities of test statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def chi_square_tail(x: float, df: int) -> float:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds ``x``.

    Starts from one or two degrees of freedom and adds the term of every further two.
    """
    if not x > 0:
        return 1.0
    half = x / 2
    tail, k = (math.erfc(math.sqrt(half)), 0.5) if df % 2 else (math.exp(-half), 1.0)
    while 2 * k < df:
        tail += math.exp(k * math.log(half) - half - math.lgamma(k + 1))
        k += 1
    return min(tail, 1.0)


@F.pandas_udf(DoubleType())
def chi_square_p(x: pd.Series, df: pd.Series) -> pd.Series:
    """Null without a statistic or a degree of freedom."""
    return pd.Series([None if np.isnan(v) or not n > 0 else chi_square_tail(v, int(n)) for v, n in zip(x.astype(float), df.fillna(0))], dtype=float)
