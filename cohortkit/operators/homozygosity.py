"""Long stretches of a sample's chromosome without a heterozygous call.

A task sees one stretch of a chromosome for one tile of samples. Runs that end inside
it are complete; what touches its borders is handed on as one small row each, and
Spark joins the pieces that follow one another without a heterozygous call between.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.genotypes import unpacked
from cohortkit.session import ship_package

_CALLS_AT_ONCE = 1 << 20
PIECES = "place long, chrom string, stretch long, broken boolean, run long, start_pos long, end_pos long, n_variants long"


def pieces_of(calls: np.ndarray, pos: np.ndarray) -> pd.DataFrame:
    """Homozygous pieces of all samples of a tile, a row of ``calls`` each: ``sample, run, last, start_pos, end_pos, n_variants``.

    ``calls`` are ALT copies in order of position, 3 is missing. ``run`` counts the heterozygous
    calls before a piece, ``last`` those of the sample.
    """
    hets = np.cumsum(calls == 1, axis=1, dtype=np.int32)
    sample, at = np.nonzero((calls == 0) | (calls == 2))
    run = hets[sample, at]
    starts = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (run[1:] != run[:-1])]) if len(run) else np.arange(0)
    ends = np.r_[starts[1:], len(run)][:len(starts)] - 1
    own = sample[starts]
    return pd.DataFrame({"sample": own, "run": run[starts], "last": hets[own, -1], "start_pos": pos[at[starts]], "end_pos": pos[at[ends]],
                         "n_variants": ends - starts + 1})


def homozygous_runs(variants: DataFrame, records: DataFrame, n_samples: int, least: int, stretch: int = 1 << 13, tile: int = 1024) -> DataFrame:
    """``place, chrom, start_pos, end_pos, n_variants`` of every run at least ``least`` bases long.

    ``variants`` has ``variant_idx, chrom, pos``, ``records`` their packed ALT copies
    of ``n_samples``. A missing call neither breaks a run nor belongs to it. A task sees
    ``stretch`` variants that follow one another, which is all of a chromosome on most arrays. ``tile``
    is a multiple of four, so that tiles begin at whole bytes.
    """
    ship_package(variants.sparkSession)
    by_pos = Window.partitionBy("chrom").orderBy("pos", "variant_idx")
    placed = variants.select("variant_idx", "chrom", "pos", F.floor((F.row_number().over(by_pos) - 1) / stretch).alias("stretch"),
                             (F.count(F.lit(1)).over(Window.partitionBy("chrom")) <= stretch).alias("whole"))
    tiles = F.explode(F.sequence(F.lit(0), F.lit(max(-(-n_samples // tile) - 1, 0)))).alias("tile")
    parts = placed.join(records, "variant_idx").select("variant_idx", "chrom", "pos", "stretch", "whole", "record", tiles)
    parts = parts.withColumn("part", F.substring("record", F.col("tile") * (tile // 4) + 1, F.lit(tile // 4))).drop("record")

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pos", "variant_idx"])
        first, whole = int(key[2]) * tile, bool(rows["whole"].iloc[0])
        calls, pos = unpacked(rows["part"].tolist(), min(tile, n_samples - first)).T, rows["pos"].to_numpy()
        out = []
        for start in range(0, len(calls), step := max(1, _CALLS_AT_ONCE // len(pos))):
            some = np.ascontiguousarray(calls[start:start + step])
            found = pieces_of(some, pos)
            border = ~whole & ((found["run"] == 0) | (found["run"] == found["last"]))
            found = found[border | (found["end_pos"] - found["start_pos"] >= least)].assign(broken=found["last"] > 0)
            found["run"] = np.where(border[found.index], np.minimum(found["run"], 1), -1)
            if not whole:  # a heterozygous call parts the neighbours even where no piece lies before it
                broken = np.flatnonzero((some == 1).any(1))
                empty = np.setdiff1d(broken, found.loc[found["run"] == 0, "sample"])
                found = pd.concat([found, pd.DataFrame({"sample": empty, "run": 0, "broken": True, "n_variants": 0})])
            out.append(found.assign(place=first + start + found["sample"]))
        found = pd.concat(out).assign(chrom=key[0], stretch=key[1])
        return found.astype({"start_pos": "Int64", "end_pos": "Int64"})[["place", "chrom", "stretch", "broken", "run", "start_pos", "end_pos", "n_variants"]]

    pieces = parts.groupBy("chrom", "stretch", "tile").applyInPandas(cut, PIECES)
    # pieces of one run: none of the stretches between them is broken
    earlier = Window.partitionBy("place", "chrom").orderBy("stretch").rangeBetween(Window.unboundedPreceding, -1)
    breaks = F.coalesce(F.count_if(F.col("broken") & (F.col("run") == 0)).over(earlier), F.lit(0))
    joined = pieces.where("run >= 0").withColumn("run", breaks + F.col("run")).groupBy("place", "chrom", "run").agg(
        F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.sum("n_variants").alias("n_variants"))
    columns = ["place", "chrom", "start_pos", "end_pos", "n_variants"]
    return joined.select(columns).where(F.col("end_pos") - F.col("start_pos") >= least).union(pieces.where("run < 0").select(columns))
