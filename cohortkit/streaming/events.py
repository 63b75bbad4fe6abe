"""Streaming versions of the cohort building blocks.

Event rows arrive as files in one folder per event table.  Each job is a
Structured Streaming query with a checkpoint, so a stopped job resumes where
it stopped without losing or repeating rows, and each ends equal to its
batch counterpart over everything that has arrived:

* ``severe_persons``: stream-static match against the concept sets, then
  ``dropDuplicates`` on the person (state grows with the number of severe
  people, not with events);
* ``event_dedup``: ``dropDuplicates`` on the occurrence ID into a Parquet
  sink (exactly-once through the checkpoint);
* ``daily_event_counts``: dedup on ``(domain, occurrence_id)`` then a
  streaming count per ``(domain, day)`` in complete mode;
* ``case_pairs``: a stream-stream inner join keyed by ``(person, N-day
  bucket)``; a late row may match an event of any age, so no watermark
  bounds the join state, and each new row looks up only its own keys.

State lies in RocksDB on the executors' disks. It holds every event for good, and
in the heap it would outgrow an executor and be copied whole for every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortkit import schemas
from cohortkit import study as st
from cohortkit.functions.expressions import MICROS_PER_DAY, epoch_micros, utc_date, within_day_window
from cohortkit.operators import concepts as cc
from cohortkit.sources.clinical import DOMAIN_COLUMNS

TABLE_SCHEMA = {
    "condition": schemas.CONDITION_OCCURRENCE,
    "procedure": schemas.PROCEDURE_OCCURRENCE,
    "observation": schemas.OBSERVATION_OCCURRENCE,
    "visit": schemas.VISIT_OCCURRENCE,
}


def _arrivals(spark: SparkSession, folder: str, domain: str, max_files: int | None, max_bytes: int | None) -> DataFrame:
    """Rows of one event table as they arrive, at most so many files or bytes in a batch.

    A batch costs the same however few rows it has, so tables of many small files want a limit in bytes.
    """
    if max_files and max_bytes:
        raise ValueError("limit a batch by files or by bytes, not by both")
    reader = spark.readStream.schema(TABLE_SCHEMA[domain])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader.parquet(folder)


def event_stream(spark: SparkSession, folder: str, domain: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """One event table as a stream in the common event layout."""
    raw = _arrivals(spark, folder, domain, max_files, max_bytes)
    _table, id_col, concept_col, ts_col, age_col = DOMAIN_COLUMNS[domain]
    return raw.select(
        F.lit(domain).alias("domain"),
        F.col(id_col).alias("occurrence_id"),
        "person_id",
        F.col(concept_col).alias("concept_id"),
        F.col(ts_col).alias("event_ts"),
        (F.col(age_col) if age_col else F.lit(None).cast("bigint")).alias("age_at_event"),
    )


# for sessions that don't settle these themselves; a batch then saves only the state it changed
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, query_builder: DataStreamWriter, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Starts a stream whose state has no more partitions than the cluster has cores.

    Every batch writes files for every partition of every state, however few rows
    come, so more partitions than tasks that run at once only add time. The first
    start settles their number for good; Spark keeps it with the checkpoint.
    """
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    open_settings = {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    for k, v in open_settings.items():
        spark.conf.set(k, v)
    try:
        handle = q.start()  # takes a copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for k in open_settings:
            spark.conf.unset(k)
    if trigger_once:
        handle.awaitTermination()
    return handle


def _severe_stream(spark, folders, expansion, study, max_files, max_bytes):
    frames = []
    for source, cs in zip(st.SEVERE_SOURCES, study.concept_sets[1:]):
        ev = event_stream(spark, folders[source], source, max_files, max_bytes)
        if cs.include_descendants:
            concepts = cc.role_concepts(expansion, ({
                "condition": st.SEVERE_CONDITION, "procedure": st.SEVERE_PROCEDURE,
                "observation": st.SEVERE_OBSERVATION, "visit": st.SEVERE_VISIT}[source],)).select("concept_id").distinct()
            ev = ev.join(F.broadcast(concepts), "concept_id")
        else:
            ev = ev.filter(F.col("concept_id").isin(list(cs.ids)))
        frames.append(ev.select("person_id", F.col("event_ts").alias("severe_ts")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def severe_persons(spark: SparkSession, folders: dict[str, str], concept_ancestor: DataFrame, out: str,
                   checkpoint: str, study: st.Study = st.DEFAULT_STUDY, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Keeps ``out`` equal to the severe people of every row that has arrived."""
    expansion = cc.concept_expansion(spark, concept_ancestor, study)
    people = _severe_stream(spark, folders, expansion, study, max_files, max_bytes).select("person_id").dropDuplicates(["person_id"])
    _run(spark, people.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


def event_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Passes each condition occurrence once, however late a repeat arrives."""
    rows = _arrivals(spark, folder, "condition", max_files, max_bytes).dropDuplicates(["condition_occurrence_id"])
    _run(spark, rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(schemas.CONDITION_OCCURRENCE).parquet(out)


def daily_event_counts(spark: SparkSession, folders: dict[str, str], out: str, checkpoint: str,
                       max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Distinct events per (domain, UTC day), updated as rows arrive."""
    frames = [event_stream(spark, folders[d], d, max_files, max_bytes) for d in st.SEVERE_SOURCES]
    ev = frames[0]
    for f in frames[1:]:
        ev = ev.unionByName(f)
    ev = ev.filter(F.col("event_ts").isNotNull()).select(
        "domain", "occurrence_id", utc_date(F.col("event_ts")).alias("day")
    ).dropDuplicates(["domain", "occurrence_id", "day"])
    counts = ev.groupBy("domain", "day").agg(F.count(F.lit(1)).alias("n_events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(out)


def case_pairs(spark: SparkSession, folders: dict[str, str], concept_ancestor: DataFrame, out: str, checkpoint: str,
               days: int = 7, study: st.Study = st.DEFAULT_STUDY, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Case pairs over every row that has arrived, late rows included.

    A stream-stream inner join on ``(person, N-day bucket)`` with the day
    window as a residual condition.  No watermark is set, because a row of
    any lateness may still match: both sides stay in keyed state, and a new
    row looks up only the state of its own person and bucket (not the whole
    history).  ``dropDuplicates`` on ``(person_id, condition)`` then passes
    each pair once.
    """
    expansion = cc.concept_expansion(spark, concept_ancestor, study)
    labels = cc.role_concepts(expansion, (st.PHENOTYPE,)).select("concept_id", F.col("label").alias("condition"))
    width = max(int(days), 1) * MICROS_PER_DAY
    pheno = (
        event_stream(spark, folders["condition"], "condition", max_files, max_bytes)
        .join(F.broadcast(labels), "concept_id")
        .filter(F.col("event_ts").isNotNull())
        .select(
            F.col("person_id").alias("p_person"), "condition", "event_ts",
            F.floor(epoch_micros(F.col("event_ts")) / F.lit(width)).cast("bigint").alias("p_bucket"),
        )
    )
    s_us = epoch_micros(F.col("severe_ts"))
    severe = (
        _severe_stream(spark, folders, expansion, study, max_files, max_bytes)
        .filter(F.col("severe_ts").isNotNull())
        .select(
            F.col("person_id").alias("s_person"), "severe_ts",
            F.explode(F.sequence(
                F.floor((s_us - F.lit((max(int(days), 1) - 1) * MICROS_PER_DAY)) / F.lit(width)).cast("bigint"),
                F.floor((s_us + F.lit(width)) / F.lit(width)).cast("bigint"),
            )).alias("s_bucket"),
        )
    )
    on = (
        (F.col("p_person") == F.col("s_person")) & (F.col("p_bucket") == F.col("s_bucket"))
        & within_day_window(F.col("event_ts"), F.col("severe_ts"), days)
    )
    pairs = pheno.join(severe, on, "inner").select(F.col("p_person").alias("person_id"), "condition").dropDuplicates(
        ["person_id", "condition"]
    )
    _run(spark, pairs.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema("person_id bigint, condition string").parquet(out)
