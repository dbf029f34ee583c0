import random

from corpus import documents, odd_texts

import corpus_pipeline
from tomesearch.llm.rows import saved


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    r = random.Random(12)
    prose = lambda n=120: " ".join("".join(r.choices("abcdefghijklm", k=r.randint(2, 8))) for _ in range(n))
    footer, item = "this long footer line stands in many of the documents here", prose(30)
    texts = [prose() for _ in range(80)]
    texts += [f"{prose()}\n{footer}" for _ in range(6)]  # 80 to 85
    texts += [texts[0], f"{prose(20)} {item} {prose(20)}", prose().replace(" ", " | "), *odd_texts()[:10]]
    docs = documents(spark, texts)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, scratch), "pipeline-test")
        left.append({x.doc_id for x in docs.select("doc_id").collect()})
        if len(left) < 5:
            assert docs.columns == documents(spark, []).columns
        if len(left) == 2:
            assert [x.doc_id for x in docs.where(docs.text.contains(footer)).collect()] == [85]
    clean = set(range(1, 87))  # 86 is a copy of 0
    assert left == [clean | {0, 87}, clean | {0, 87}, clean | {87}, clean, clean]
    assert docs.where("size(offsets) = size(ids) + 1 and size(ids) > 0").count() == 86


def test_a_shared_line_survives_where_its_last_holder_is_a_copy(spark, scratch):
    r = random.Random(13)
    prose = lambda n: " ".join("".join(r.choices("abcdefghijklm", k=r.randint(2, 8))) for _ in range(n))
    footer, long = "this long footer line stands in many of the documents here", prose(3000)
    texts = [f"{t}\n{footer}" for t in (long, *(prose(100) for _ in range(5)), long)]
    docs = documents(spark, texts, [10, 20, 30, 40, 50, 60, 900])
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        docs = saved(stage(spark, docs, scratch), "pipeline-test")
    left = {x.doc_id: x.text for x in docs.collect()}
    assert sorted(left) == [20, 30, 40, 50, 60, 900]
    assert [i for i, text in left.items() if footer in text] == [900]


def test_run_over_an_empty_table(spark, scratch):
    documents(spark, ["a"]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
