"""Spark session settings the jobs rely on.

All time arithmetic assumes a UTC session so that a day is always 24 hours.
Adaptive execution stays on: it coalesces small shuffle partitions and splits
skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming dedup and join state can grow with the data; RocksDB keeps it on disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cohortkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Day windows and calendar years are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    When the session names one that the Spark context has not taken up yet,
    it is handed to the context, so ``checkpoint()`` writes there.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return d
    return None


def materialise(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint when the session names a folder."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``cohortkit`` importable on the Python workers.

    UDFs and the binary data source are pickled by reference, so workers must
    be able to import the package.  It is zipped once per application (into
    the checkpoint folder when the session names one) and handed to
    ``addPyFile``, which serves it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = checkpoint_dir(spark)
    base = base[5:] if base and base.startswith("file:") else base
    folder = tempfile.mkdtemp(prefix="cohortkit-pkg-", dir=base if base and os.path.isdir(base) else None)
    target = os.path.join(folder, "cohortkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("cohortkit", os.path.relpath(full, pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
