"""Predicted genetic ancestry as (person, superpopulation) pairs.

The predictions come either as the ``ancestry_prediction`` table or as the
tab-separated file the ancestry pipeline publishes (header row, at least
``research_id`` and ``ancestry_pred``).  Repeated research IDs are kept on
purpose: a repeated ID repeats the person in the covariates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ancestry_pairs(predictions: DataFrame) -> DataFrame:
    """``person_id`` and the upper-cased, untrimmed label; null stays null."""
    return predictions.select(
        F.col("research_id").cast("bigint").alias("person_id"),
        F.upper(F.col("ancestry_pred")).alias("SUPERPOPULATION"),
    )


def read_ancestry_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the published TSV, where ``NA`` is null; only the two used columns are typed and kept."""
    raw = spark.read.options(sep="\t", header=True, inferSchema=False, nullValue="NA").csv(path)
    return raw.select(
        F.col("research_id").cast(T.LongType()).alias("research_id"),
        F.col("ancestry_pred").cast(T.StringType()).alias("ancestry_pred"),
    )
