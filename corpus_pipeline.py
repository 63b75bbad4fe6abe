"""Raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from ``folder``. Each
stage takes ``(spark, docs, folder)``, and its result is written before the next
begins, so a lost executor costs one stage's work at most; the table before it is
then deleted.

``docs`` needs ``doc_id`` and ``text``, for the first stage also ``lang``. All
stages but the last return the columns they were given, whatever their names. A null
text has no language and goes in the first stage; later stages treat it as empty. A
null ``doc_id`` is an identifier like any other. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import with_leaks
from cohortkit.llm.language import language_of, train
from cohortkit.llm.packing import pack
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.simhash import near_duplicates
from cohortkit.llm.support import discard, written


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents unlike every labelled language; a missing language is filled in."""
    judged = _unused(docs, "judged")
    kept = docs.withColumn(judged, language_of(train(docs), "text")).where(~F.col(f"{judged}.rejected"))
    return kept.withColumn("lang", F.coalesce("lang", f"{judged}.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest identifier of each group of near copies, and one row of it."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = written(kept.groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows")))

    def those(rows: Column) -> DataFrame:
        some = kept.where(rows)
        return docs.join(some, docs["doc_id"].eqNullSafe(some["kept_id"]), "left_semi")

    # only rows that share an identifier have to be brought together
    return those(F.col("rows") == 1).union(those(F.col("rows") > 1).dropDuplicates(["doc_id"]))


def remove_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts word sequences seen in earlier documents; a document with nothing left goes."""
    name = _unused(docs, "deduplicated")
    done = remove_repeats(docs, result=name)
    removed, text = F.col(f"{name}.n_removed"), F.col(f"{name}.text")
    done = done.where((removed == 0) | (removed < F.col(f"{name}.n_words")))
    new = {"text": F.when(removed > 0, text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(removed > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return done.withColumns(new).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = _unused(docs, "leaks")
    found = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), result=leaks)
    return found.where(F.coalesce(F.size(leaks), F.lit(0)) <= 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens."""
    return pack(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", remove_repeated_text),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
        if before:
            discard(before)
        before = docs
    return docs
