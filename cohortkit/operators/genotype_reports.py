"""Reports that read genotype rows in place: sample quality, group frequencies and platform agreement.

Calls are folded into counters in the task that reads them, so what crosses
the shuffle is a small row per sample, or per variant and group, and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.genotypes import Masks, kept_calls
from cohortkit.operators.sizing import broadcast_if_small


def sample_report(rows: DataFrame, kept: DataFrame, passing: DataFrame, on_x: DataFrame, masks: Masks | None = None) -> DataFrame:
    """Quality of every kept sample.

    ``passing`` holds the founder genotype counts of the autosomal variants to
    judge by, ``on_x`` the variants of the X chromosome. ``inbreeding`` is one
    minus the observed over the expected heterozygous calls, where the expected
    share of a variant is ``2p(1-p)`` with ``p`` its frequency among founders.
    Rates without a denominator are null.
    """
    alt, ref = (2 * F.col(f"founder_{hom}") + F.col("founder_het") for hom in ("hom_alt", "hom_ref"))
    share = F.coalesce(F.try_divide(2 * alt * ref, (alt + ref) * (alt + ref)), F.lit(0.0))
    judged = passing.select("variant_idx", share.alias("share")).unionByName(on_x.select("variant_idx", F.lit(None).cast("double").alias("share")))
    calls = kept_calls(rows.join(broadcast_if_small(judged), "variant_idx"), masks or Masks(kept), "share")
    called, het, autosomal = F.col("alt_count").isNotNull(), F.col("alt_count") == 1, F.col("share").isNotNull()
    counted = calls.groupBy("k.sample_idx").agg(
        F.count_if(autosomal & called).alias("n_called"), F.count_if(autosomal & het).alias("n_het"),
        F.sum(F.when(called, F.col("share"))).alias("expected_het"),
        F.count_if(~autosomal & called).alias("x_calls"), F.count_if(~autosomal & het).alias("x_het"))
    n_judged = F.lit(passing.count())
    found = kept.select("sample_idx", "sex").join(counted, "sample_idx", "left").na.fill(
        0, ["n_called", "n_het", "expected_het", "x_calls", "x_het"])
    return found.select(
        "sample_idx", "sex", F.try_divide(n_judged - F.col("n_called"), n_judged).alias("missing_rate"), "n_het", "expected_het",
        (1 - F.try_divide("n_het", "expected_het")).alias("inbreeding"), "x_calls", "x_het")


def group_frequencies(rows: DataFrame, kept: DataFrame, variants: DataFrame, groups: DataFrame, group: str, min_maf: float) -> DataFrame:
    """ALT frequency of every variant within each group that has a kept sample.

    ``groups`` gives people (``IID``) their labels in column ``group``; a null
    label is a group too, and someone with two labels counts in both.
    ``tested`` tells whether the minor allele is common enough for a study.
    """
    labels = groups.select(F.col("IID").cast("string").alias("iid"), group).distinct()
    members = kept.join(broadcast_if_small(labels), "iid")
    rows = rows.join(broadcast_if_small(variants.select("variant_idx")), "variant_idx", "left_semi")
    label = F.col(f"k.{group}")
    counted = kept_calls(rows, Masks(members, group)).groupBy("variant_idx", label.alias("label")).agg(
        F.count("alt_count").alias("n_called"), F.sum("alt_count").alias("alt"))
    # a handful of groups, whatever the number of people
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n_samples")).agg(F.collect_list(F.struct(group, "n_samples"))).scalar()
    pairs = variants.select("variant_idx", F.explode(sizes).alias("g")).select("variant_idx", "g.*")
    same = (pairs["variant_idx"] == counted["variant_idx"]) & pairs[group].eqNullSafe(counted["label"])
    alleles = 2 * F.col("n_called")
    return pairs.join(counted, same, "left").select(
        pairs[group], pairs["variant_idx"], "n_samples", F.coalesce("n_called", F.lit(0)).cast("bigint").alias("n_called"),
        F.try_divide("alt", alleles).alias("alt_freq"), F.try_divide(F.least(F.col("alt"), alleles - F.col("alt")), alleles).alias("maf"),
    ).withColumn("tested", F.coalesce(F.col("maf") >= min_maf, F.lit(False)))


def _sites(variants: DataFrame, name: str) -> DataFrame:
    chrom = F.regexp_replace("chrom", "^chr", "")
    return variants.select(F.col("variant_idx").alias(f"{name}_variant"), chrom.alias("chrom"), "pos", F.col("ref").alias(f"{name}_ref"),
                           F.col("alt").alias(f"{name}_alt"), F.least("ref", "alt").alias("low"), F.greatest("ref", "alt").alias("high"))


def concordance(rows: DataFrame, array: tuple[DataFrame, DataFrame], wgs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Agreement of the calls of samples with the same ``iid`` on two platforms, each given as variants and samples.

    Sites are shared when position and alleles agree, REF and ALT swapped or
    not. Whole call arrays meet by site and pair of batches; they are compared
    at the slots of the paired samples, and only counts per pair leave a task.
    """
    shared = _sites(array[0], "array").join(_sites(wgs[0], "wgs"), ["chrom", "pos", "low", "high"]).select(
        "array_variant", "wgs_variant", (F.col("array_ref") != F.col("wgs_ref")).alias("swapped"))
    a, w = (s.select("iid", *(F.col(c).alias(f"{name}_{c}") for c in ("sample_idx", "block_id", "slot")))
            for name, s in (("array", array[1]), ("wgs", wgs[1])))
    people = a.join(w, "iid").drop("iid")
    batches = people.groupBy("array_block_id", "wgs_block_id").agg(
        F.collect_list(F.struct("array_sample_idx", "wgs_sample_idx", "array_slot", "wgs_slot")).alias("people"))

    def calls(name: str) -> DataFrame:
        return rows.select(F.col("variant_idx").alias(f"{name}_variant"), F.col("block_id").alias(f"{name}_block_id"),
                           F.col("alt_counts").alias(f"{name}_calls"))

    met = calls("array").join(broadcast_if_small(shared), "array_variant").join(batches, "array_block_id").join(
        calls("wgs"), ["wgs_variant", "wgs_block_id"])
    each = met.select("swapped", "array_calls", "wgs_calls", F.explode("people").alias("p")).select(
        "p.array_sample_idx", "p.wgs_sample_idx", "swapped", F.get("array_calls", F.col("p.array_slot")).alias("x"),
        F.get("wgs_calls", F.col("p.wgs_slot")).alias("y"))
    same: Column = F.col("x") == F.when(F.col("swapped"), 2 - F.col("y")).otherwise(F.col("y"))
    keys = ["array_sample_idx", "wgs_sample_idx"]
    counted = each.groupBy(keys).agg(F.count_if(same.isNotNull()).alias("n_compared"), F.count_if(same).alias("n_equal"))
    return people.select(keys).join(counted, keys, "left").na.fill(0, ["n_compared", "n_equal"]).withColumn(
        "concordance", F.try_divide("n_equal", "n_compared"))
