"""Writers of the published outputs: covariate tables, ID lists and PLINK filesets.

Tables and lists are folders of text files that Spark writes. Genotypes are
split into ranges of variants. The task that holds a range writes it either as a
complete pair of variant file and binary file beside one shared sample file, or at
its own place in one fileset of a given name: all records are equally long, and the
lengths of the variant lines are added up first.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.operators.genotypes import BED_CODES, PGEN_CODES
from cohortkit.session import ship_package
from cohortkit.sources.plink_binary import BED_MAGIC, pgen_header, record_bytes
from cohortkit.sources.storage import join_pieces, qualified, save, save_piece

FILE_BYTES = 16 << 20  # calls in one binary file, and so in the memory of the task that writes it
PVAR_HEADER = "##fileformat=PVARv1.0\n#CHROM\tPOS\tID\tREF\tALT\n"
COUNTS = "n_missing bigint, n_hom_ref bigint, n_het bigint, n_hom_alt bigint"


# ---------------------------------------------------------------- cohort
def write_covariates(cov: DataFrame, folder: str, order: str = "IID") -> None:
    """Tab-separated text with a header and ``NA`` for null; files and their rows are sorted by ``order``."""
    cov.orderBy(order).write.csv(folder, sep="\t", header=True, nullValue="NA", emptyValue="")


def write_covariates_by_group(cov: DataFrame, folder: str, group: str = "SUPERPOPULATION") -> None:
    """One folder ``group=<value>`` per value, each like :func:`write_covariates`; a null value has a folder of its own."""
    cov.withColumn("group", F.col(group)).repartition("group", F.pmod("IID", F.lit(32))).sortWithinPartitions("group", "IID").write.partitionBy(
        "group").csv(folder, sep="\t", header=True, nullValue="NA", emptyValue="")


def write_ids(ids: DataFrame, folder: str) -> None:
    """One decimal IID per line, without a header."""
    ids.select(F.col("IID").cast("string")).write.text(folder)


# ---------------------------------------------------------------- genotypes
def _line(*columns: str | Column) -> Column:
    return F.concat_ws("\t", *(F.coalesce(F.col(c).cast("string"), F.lit("0")) if isinstance(c, str) else c for c in columns))


def _write_samples(samples: DataFrame, path: str, fmt: str) -> None:
    """PLINK wants one sample file; it grows with the people, not with their genotypes."""
    line = _line("FID", "IID", "father", "mother", "sex", F.lit("-9")) if fmt == "bed" else _line("FID", "IID", "sex")
    header = "" if fmt == "bed" else "#FID\tIID\tSEX\n"

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        lines = rows.sort_values(["block_id", "slot"])["line"]
        save(path, (header + "".join(x + "\n" for x in lines)).encode())
        return pd.DataFrame({"n": [len(rows)]})

    samples.select("block_id", "slot", line.alias("line")).groupBy().applyInPandas(write, "n long").collect()


def read_index(spark: SparkSession, folders: list[str], variant_columns: StructType) -> DataFrame:
    """The variants of filesets written by :func:`write_fileset`, with their files and call counts."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in variant_columns]
    return spark.read.schema(", ".join([*columns, "path string", COUNTS, "n_samples bigint"])).parquet(*(f"{f}/variants" for f in folders))


def write_fileset(variants: DataFrame, records: DataFrame, samples: DataFrame, folder: str, fmt: str,
                  by_chromosome: bool = False, variants_per_file: int | None = None, name: str | None = None) -> DataFrame:
    """Writes variants, their packed calls and samples into the new folder ``folder``.

    ``fmt`` is ``bed`` (with .bim and .fam) or ``pgen`` (with .pvar and .psam).
    ``samples`` has ``block_id, slot, FID, IID, sex`` and for .fam also the parents.
    Returns the index it keeps in ``folder/variants``: every written variant, the
    path of its files without the ending, and the counts of its written calls.
    ``folder/manifest`` lists the files, without header, as chromosome, calls,
    variants and samples; files span chromosomes (named ``all``) unless
    ``by_chromosome``. With ``name`` there is one fileset, ``folder/name.bed`` and so
    on, and no task holds more than ``FILE_BYTES`` of it. A variant without a record is
    an error.
    """
    spark = variants.sparkSession
    ship_package(spark)
    folder, n_samples = qualified(spark, folder), samples.count()
    per_file = variants_per_file or max(1, FILE_BYTES // max(1, record_bytes(n_samples)))
    chrom = F.regexp_replace("chrom", "^chr", "") if by_chromosome else F.lit("all")
    text, people = ("bim", "fam") if fmt == "bed" else ("pvar", "psam")
    codes = BED_CODES if fmt == "bed" else PGEN_CODES
    line = _line("chrom", "id", "cm" if "cm" in variants.columns else F.lit("0"), "pos", "alt", "ref") if fmt == "bed" else _line(
        "chrom", "pos", "id", "ref", "alt")
    shifts = np.array([0, 2, 4, 6], np.uint8)

    header = b"" if fmt == "bed" else PVAR_HEADER.encode()
    rows = variants.select("variant_idx", chrom.alias("chr"), line.alias("line")).join(records.select("variant_idx", "record"), "variant_idx")
    rows = rows.withColumn("range", F.floor(F.col("variant_idx") / per_file))
    starts: dict[int, tuple[int, int]] = {}  # of each range, in the variant file and in the binary file
    if name:
        if fmt != "bed":
            raise ValueError("only .bed files can be written in pieces: the header of others counts the variants")
        at = [0, len(BED_MAGIC)]
        # one row for every FILE_BYTES of calls
        for r in rows.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line") + 1).alias("text")).orderBy("range").collect():
            starts[r["range"]] = tuple(at)
            at = [at[0] + r["text"], at[1] + r["n"] * record_bytes(n_samples)]

    def write(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("variant_idx")
        lines = "".join(x + "\n" for x in part["line"]).encode()
        if name:
            path, (text_at, calls_at) = f"{folder}/{name}", starts[key[1]]
            save_piece(f"{path}.{text}", text_at, lines)
            first = calls_at == len(BED_MAGIC)
            save_piece(f"{path}.{fmt}", 0 if first else calls_at, b"".join([BED_MAGIC * first, *part["record"]]))
        else:
            path = f"{folder}/{key[0]}-{key[1]:08d}-{uuid.uuid4().hex[:8]}"  # a repeated task writes files of its own
            save(f"{path}.{text}", header + lines)
            save(f"{path}.{fmt}", b"".join([BED_MAGIC if fmt == "bed" else pgen_header(len(part), n_samples), *part["record"]]))
        seen = [np.bincount((np.frombuffer(r, np.uint8)[:, None] >> shifts & 3).ravel()[:n_samples], minlength=4) for r in part["record"]]
        ref, het, alt = (np.array([s[codes[copies]] for s in seen], np.int64) for copies in (0, 1, 2))
        return pd.DataFrame({"variant_idx": part["variant_idx"].to_numpy(), "path": path, "n_missing": n_samples - ref - het - alt,
                             "n_hom_ref": ref, "n_het": het, "n_hom_alt": alt})

    sample_file = f"{folder}/{name or 'samples'}.{people}"
    _write_samples(samples, sample_file, fmt)
    done = rows.groupBy("chr", "range").applyInPandas(write, f"variant_idx bigint, path string, {COUNTS}")
    done.write.parquet(f"{folder}/counts")
    if starts:
        join_pieces(f"{folder}/{name}.{text}", [t for t, _ in starts.values()])
        join_pieces(f"{folder}/{name}.{fmt}", [0 if c == len(BED_MAGIC) else c for _, c in starts.values()])
    counts = spark.read.schema(done.schema).parquet(f"{folder}/counts")
    variants.join(counts, "variant_idx").withColumn("n_samples", F.lit(n_samples).cast("bigint")).write.parquet(f"{folder}/variants")
    index = read_index(spark, [folder], variants.schema)
    if index.count() != variants.count():
        raise RuntimeError(f"{folder}: not every variant was written")
    files = (F.concat("path", F.lit(f".{end}")).alias(end) for end in (fmt, text))
    index.select(chrom.alias("chr"), *files, F.lit(sample_file).alias(people)).distinct(
    ).orderBy(fmt).write.csv(f"{folder}/manifest")
    return index
