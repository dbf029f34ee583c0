"""Shards along a Hilbert curve through document metadata.

Language, source, size and id are each quantised into equally filled buckets.
A document's buckets are a cell of a grid, and the Hilbert curve passes the
cells so that neighbours on the curve are neighbours in every dimension. Runs
of the curve therefore have narrow ranges in all dimensions at once, and a
filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.llm.rows import saved

ROW_BITS = 33  # monotonically_increasing_id() holds the row's place in its partition in these bits


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points given as one row of integers below 2**bits for each axis.

    Skilling's transform: undo the curve's rotations from the highest bit
    down, Gray-code the result, and interleave the bits of the axes.
    """
    x = axes.astype(np.int64).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    out = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | row >> b & 1
    return out


def _in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows stored in order, with part (a range of the order) and place (rising along it, from 0 in each part)."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return saved(placed, "shard-order").select(
        "*", F.shiftright("at", ROW_BITS).alias("part"), F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("place")
    ).drop("at")


def _starts(placed: DataFrame, amount: Column) -> DataFrame:
    """For each part, the amount in the parts before it (start) and in all parts (total)."""
    upto = Window.orderBy("part")  # one row for each partition
    parts = placed.groupBy("part").agg(F.sum(amount).alias("n"))
    return parts.select(
        "part", (F.sum("n").over(upto) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy()).alias("total")
    )


def _name_cuts(rows: DataFrame, dims: list[str], buckets: int) -> dict[str, list[tuple[str, int]]]:
    """For each column of names, the first name of each of `buckets` equally filled buckets, with the bucket's number.

    Whole names are compared. Buckets that a frequent name fills alone are skipped.
    """
    named = rows.select(F.explode(F.array(*(F.struct(F.lit(i).alias("dim"), F.col(d).alias("name")) for i, d in enumerate(dims)))).alias("x"))
    counts = _in_order(named.select("x.*").groupBy("dim", "name").agg(F.count("*").alias("n")), ["dim", "name"])
    before = F.sum("n").over(Window.partitionBy("part").orderBy("place")) - F.col("n") + F.col("start")
    bucket = F.expr(f"cast(pmod(before * {len(dims)}, total) * {buckets} div total as int)")  # every column has total / len(dims) names
    firsts = (
        counts.join(F.broadcast(_starts(counts, F.col("n"))), "part").withColumn("before", before)
        .groupBy("dim", bucket.alias("bucket")).agg(F.min("name").alias("name")).where("name is not null")
    )
    found = firsts.collect()
    return {d: sorted((r.name, r.bucket) for r in found if r.dim == i) for i, d in enumerate(dims)}


def _bucket(name: Column, cuts: list[tuple[str, int]]) -> Column:
    """The bucket that holds the name; 0 for null."""
    found = F.when(name.isNull(), 0)
    for first, n in reversed(cuts):
        found = found.when(name >= F.lit(first), n)
    return found.otherwise(0)


def assign_shards(docs: DataFrame, n_shards: int = 8, bits: int = 5) -> DataFrame:
    """Cut `docs` into shards that are runs of the Hilbert curve with row counts at most one apart.

    Returns a row per input row: doc_id, size (UTF-8 bytes of the text plus
    one), text_crc32, curve (place on the curve), shard and slot (place in
    the shard, without gaps from 0). Null texts have size 1 and the checksum
    of no bytes; null metadata sorts first. Rows that tie on the curve are
    ordered by checksum, id and size, so equal texts of a cell stay together.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    narrow = saved(
        docs.select("doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), "lang", "source"),
        "shard-rows",
    )
    names, numbers = ["lang", "source"], ["size", "doc_id"]
    name_cuts = _name_cuts(narrow, names, 2**bits)
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = [list(c or []) for c in narrow.agg(*(F.percentile_approx(d, shares, 10_000) for d in numbers)).first()]

    @F.pandas_udf("long")
    def curve(lang: pd.Series, source: pd.Series, size: pd.Series, doc_id: pd.Series) -> pd.Series:
        placed = [np.searchsorted(c, v) for c, v in zip(cuts, (size, doc_id.fillna(-1)))]
        return pd.Series(hilbert_index(np.stack([lang, source, *placed]), bits))

    places = curve(*(_bucket(F.col(d), name_cuts[d]) for d in names), *numbers)
    placed = _in_order(
        narrow.select("doc_id", "size", "text_crc32", places.alias("curve")), ["curve", "text_crc32", "doc_id", "size"]
    )
    return (
        placed.join(F.broadcast(_starts(placed, F.lit(1))), "part")
        .withColumn("rank", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"cast(rank * {n_shards} div total as int)"))
        .select(
            "doc_id", "size", "text_crc32", "curve", "shard",
            F.expr(f"rank - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot"),
        )
    )
