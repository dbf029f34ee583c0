import zlib

import numpy as np
from corpus import documents, odd_texts
from pyspark.sql import functions as F

from tomesearch.llm.hilbert import assign_shards, hilbert_index


def test_curve_visits_each_cell_once_in_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(2**bits)] * dims)])
        places = hilbert_index(cells, bits)
        assert sorted(places) == list(range(2 ** (bits * dims)))
        path = cells[:, np.argsort(places)]
        assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_shards_are_even_and_hold_every_row(spark):
    texts = odd_texts() * 3
    ids = [None, 5, 5, *range(3, len(texts))]
    docs = documents(spark, texts, ids, langs=("en", None, "de"), sources=("a", "b", "", None, "a"))
    got = assign_shards(docs).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == len(texts) and list(sizes.index) == list(range(8)) and sizes.max() - sizes.min() <= 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    want = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    assert sorted(zip(got["size"], got.text_crc32)) == want
    assert (got.sort_values(["shard", "slot"]).curve.diff().dropna() >= 0).all()


def test_shards_prune_each_dimension(spark):
    docs = spark.range(4096).select(
        F.col("id").alias("doc_id"), F.expr("repeat('x', cast(pmod(hash(id), 500) as int))").alias("text"),
        F.expr("concat('l', pmod(hash(id, 1), 4))").alias("lang"), F.expr("concat('s', pmod(hash(id, 2), 16))").alias("source"),
    )
    placed = assign_shards(docs, n_shards=64).join(docs, "doc_id")
    spread = placed.groupBy("shard").agg(F.countDistinct("lang").alias("l"), F.countDistinct("source").alias("s"))
    assert spread.agg(F.avg("l"), F.avg("s")).first()[0] < 3 and spread.agg(F.avg("s")).first()[0] < 12


def test_names_that_begin_alike_prune_as_well_as_short_ones(spark):
    def sources_in_a_shard(prefix):
        docs = spark.range(4096).select(
            F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("en").alias("lang"),
            F.concat(F.lit(prefix), F.expr("pmod(hash(id, 2), 16)")).alias("source"),
        )
        placed = assign_shards(docs, n_shards=64).join(docs, "doc_id")
        return placed.groupBy("shard").agg(F.countDistinct("source").alias("s")).agg(F.avg("s")).first()[0]

    assert sources_in_a_shard("https://www.example.org/") == sources_in_a_shard("s") < 8


def test_few_and_no_rows(spark):
    docs = documents(spark, ["a", None, "b"])
    assert assign_shards(docs).where("slot = 0").count() == 3
    assert assign_shards(docs.limit(0)).count() == 0
