"""The corpus operators applied to the tables of a corpus folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.alignment import align
from cohortkit.llm.decontamination import with_leaks
from cohortkit.llm.language import language_of, train
from cohortkit.llm.licences import scan_licences
from cohortkit.llm.mixing import mix, n_words
from cohortkit.llm.neighbours import nearest
from cohortkit.llm.packing import pack
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.scoring import score_documents
from cohortkit.llm.simhash import near_duplicates
from cohortkit.llm.support import written
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.urls import judge_urls

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return pack(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once sequences of 20 words seen earlier are gone."""
    done = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                       F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, never learned from; a null identifier counts as an empty one."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = docs.withColumn("judged", language_of(train(docs.where(~held_out())), "text"))
    return judged.select("doc_id", held_out().alias("held_out"), F.col("judged.lang").alias("lang_pred"), "judged.score", "judged.rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of changed words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what the rules teach."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_probability")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    # labels grow with the corpus, so the join is the same at every size
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id").hint("merge")
    scored = score_documents(docs, docs.join(good, "doc_id", "left_semi"))
    return scored.select("doc_id", "lm_score.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licences", "licences_sentences")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "token_counts.*")


def source_schedules(docs: DataFrame) -> DataFrame:
    """Schedules for the sources in name order: heavy ones that fade, middling steady ones, light ones that grow.

    Their mean weights are 5, 2 and 1, and then again from the start.
    """
    kinds = F.array(*[F.array(*map(F.lit, ends)) for ends in ((7.0, 3.0), (2.0, 2.0), (0.0, 2.0))])
    sources = docs.select("source").distinct()  # one small row per source
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    return sources.select("source", F.posexplode(kinds[F.col("number") % 3]).alias("at", "weight"))


def curriculum(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a training run over 1.5 times the corpus takes of it, first due first."""
    docs = written(table(spark, folder, "documents").select("doc_id", "source", n_words("text").alias("size")))
    mixed = mix(docs, source_schedules(docs)).select("doc_id", "mix.*")
    return mixed.orderBy(F.get("passes", 0)["time"].asc_nulls_last(), "doc_id")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens line up under two public tokenizers."""
    return align(table(spark, folder, "documents"))
