"""Mixing sources to target weights that change over the course of training.

Each source has a schedule: its weight at points of training time between 0 and 1,
with straight lines between them. The area under the schedule decides how many
words the source gives in all; its shape decides when. Documents of a source follow
one another in a fixed random order, and a document that begins after so many of
the source's words is due when the area under the schedule has reached the same
share. Sorting all documents by that time gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import written

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """Number of words between spaces, tabs and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def areas(schedules: DataFrame) -> DataFrame:
    """The straight pieces of each source's schedule, with the area before each of them.

    ``schedules`` has rows ``source, at, weight``. Returns ``source, area`` and
    ``pieces``, sorted by time.
    """
    by_time = Window.partitionBy("source").orderBy("at")
    ends = schedules.select("source", "at", F.col("weight").cast("double").alias("weight"),
                            F.lead("at").over(by_time).alias("until"), F.lead("weight").over(by_time).cast("double").alias("then"))
    pieces = ends.where("until > at").withColumn("area", (F.col("until") - F.col("at")) * (F.col("weight") + F.col("then")) / 2)
    pieces = pieces.withColumn("before", F.sum("area").over(by_time) - F.col("area"))
    return pieces.groupBy("source").agg(
        F.sum("area").alias("area"), F.array_sort(F.collect_list(F.struct("before", "at", "until", "weight", "then"))).alias("pieces"))


def targets(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Adds ``target``: a share of ``total`` by ``area``, at most ``max_repeats`` times the source's size.

    What such sources cannot take is shared among the others by the same areas,
    until none is above its limit. Only sums reach the driver.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    level, capped = 0.0, -1
    while True:
        full = most < F.col("area") * F.lit(level)
        now = sources.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
                          F.coalesce(F.sum(F.when(~full, F.col("area"))), F.lit(0.0))).first()
        if now[0] == capped:
            return sources.withColumn("target", F.least(most, F.col("area") * F.lit(level)))
        capped = now[0]
        level = (total - now[1]) / now[2] if now[2] else math.nextafter(math.inf, 0)


def _time_of(share: Column, schedule: str = "pieces") -> Column:
    """The training time at which the area under the schedule reaches ``share``."""
    piece = F.try_element_at(F.filter(schedule, lambda p: p["before"] <= share), F.lit(-1))
    left = F.greatest(share - piece["before"], F.lit(0.0))
    slope = (piece["then"] - piece["weight"]) / (piece["until"] - piece["at"])
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * slope * left, F.lit(0.0)))
    return F.least(piece["until"], piece["at"] + F.coalesce(F.try_divide(2 * left, piece["weight"] + root), F.lit(0.0)))


def mix(docs: DataFrame, schedules: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
        budget: float = 1.5, max_repeats: float = 2.0, result: str = "mix") -> DataFrame:
    """Decides how many words of each document a training run takes, and when.

    The run takes ``budget`` times all words of ``docs``; no source is passed
    through more than ``max_repeats`` times. ``schedules`` has rows ``source, at,
    weight``. Adds a struct ``result`` to each row: ``size, source_size, target``
    (words the source should give), ``taken`` (words taken from the document,
    repeats counted) and ``passes``, the time and number of words of each
    repetition. The last document of a source is cut where its target ends.

    A null source is a source like any other. A source without a schedule gives
    nothing, and so does one without words. A null size counts as 0. Repeated rows
    are documents of their own; rows that share identifier and size may change
    places. An empty table stays empty. A column already named ``result`` is
    replaced. ``docs`` is read twice, so it should be a stored table.
    """
    spark = docs.sparkSession
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # the order within a source; slices are ranges of it, so their number changes no result
    order = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(size_col)), 11)
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != result]).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"), order.alias("place"), F.col(id_col).alias("id"),
        F.floor(order / F.lit(2.0**53) * slices).cast("int").alias("slice"))
    sizes = written(rows.groupBy("source", "slice").agg(F.sum("size").alias("n")))
    sources = sizes.groupBy("source").agg(F.sum("n").alias("source_size")).alias("s")
    sources = sources.join(areas(schedules).alias("a"), F.expr("s.source <=> a.source"), "left").select(
        "s.source", "source_size", F.coalesce("area", F.lit(0.0)).alias("area"), "pieces")
    sources = written(sources)
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    planned = targets(sources, budget * total, max_repeats).alias("p")
    before = F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n")
    planned = sizes.select("source", "slice", before.alias("before")).alias("b").join(planned, F.expr("b.source <=> p.source")).select(
        F.col("b.source").alias("of"), F.col("slice").alias("of_slice"), "before", "source_size", "area", "pieces", "target")
    within = Window.partitionBy("source", "slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum("size").over(within) - F.col("size"))
    rows = rows.join(planned, F.expr("source <=> of and slice = of_slice")).withColumn("start", F.col("start") + F.col("before"))

    def one_pass(k: Column) -> Column:
        start = F.col("start") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        share = F.try_divide((start + words / 2) * F.col("area"), F.col("target"))
        return F.struct(_time_of(share).alias("time"), words.alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1)), one_pass), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda s, p: s + p["words"])
    rows = rows.withColumn("passes", passes)
    return rows.select("row.*", F.struct("size", "source_size", "target", taken.alias("taken"), "passes").alias(result))


def in_training_order(mixed: DataFrame, result: str = "mix") -> DataFrame:
    """One row per repetition of a document that :func:`mix` takes, sorted by time over all partitions.

    The struct ``result`` becomes ``time, words``: the first so many words of the
    document are due then.
    """
    return mixed.withColumn(result, F.explode(f"{result}.passes")).orderBy(f"{result}.time")
