"""Readers of the health-record, ancestry and genotype tables.

A *table source* is either a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``) or a catalog database.  Tables are always read
with the schemas of :mod:`cohortkit.schemas`; Catalyst then prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import schemas


class TableSource:
    """Where the study tables live.

    ``location`` is a folder (local, HDFS, object store) or, with
    ``catalog=True``, a database name in the session catalog.
    """

    def __init__(self, spark: SparkSession, location: str, catalog: bool = False, fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/") if not catalog else location
        self.catalog = catalog
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLE_SCHEMAS[name]
        if self.catalog:
            df = self.spark.table(f"{self.location}.{name}")
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{self.location}/{name}.{self.fmt}" if self.fmt == "parquet" else os.path.join(self.location, name)
        return self.spark.read.schema(schema).format(self.fmt).load(path)

    # Named accessors keep call sites readable.
    def person(self) -> DataFrame:
        return self.read("person")

    def concept(self) -> DataFrame:
        return self.read("concept")

    def concept_ancestor(self) -> DataFrame:
        return self.read("concept_ancestor")

    def ancestry_prediction(self) -> DataFrame:
        return self.read("ancestry_prediction")

    def variant(self) -> DataFrame:
        return self.read("variant")

    def genotype_sample(self) -> DataFrame:
        return self.read("genotype_sample")

    def genotype_row(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Calls, or only those of a range of variant numbers."""
        rows = self.read("genotype_row")
        return rows if first is None or last is None else rows.where(F.col("variant_idx").between(first, last))


def source(spark: SparkSession, location: str, catalog: bool = False) -> TableSource:
    return TableSource(spark, location, catalog=catalog)
