"""The corpus pipeline from end to end on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_a_repeated_document_stays(spark, corpus):
    texts = ["one two three four five", "six seven eight nine ten", "eleven twelve thirteen"]
    documents = corpus([*texts, texts[0]])
    repeated = documents.union(documents.filter("doc_id in (0, 1, 3)")).union(
        spark.createDataFrame([(2, "quite another text here", None, 7, "k")], documents.schema))
    kept = corpus_pipeline.drop_near_duplicates(spark, repeated, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [
        (0, texts[0]), (1, texts[1]), (2, texts[2]), (2, "quite another text here")]


def test_texts_that_share_an_id_are_judged_separately(spark, corpus, scratch_dir):
    copied, own = "one two three four five six seven", "quite another text of eight words or so"
    columns = corpus([]).schema
    rows = [(i, t, None, 7, "k") for i, t in [(0, copied), (5, copied), (5, own), (None, own + " x"),
                                              (None, None), (9, "")]]
    documents = spark.createDataFrame(rows, columns)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in kept) == [
        (-1, own + " x"), (0, copied), (5, own), (9, "")]
    spark.createDataFrame([(1, own)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaks(spark, documents.limit(3), scratch_dir).collect()
    assert sorted((r.doc_id, r.text) for r in clean) == [(0, copied), (5, copied)]


def test_stages_accept_an_empty_table(spark, corpus, scratch_dir):
    for name, columns in (("labels", "doc_id long, quality int, toxic int"),
                          ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus([]), scratch_dir).collect() == []


def test_pipeline_applies_every_stage(spark, scratch_dir):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    texts[11] = texts[10]  # a copy
    item = " ".join(words[:40])
    texts[12] = texts[12] + " " + item
    texts[13] += " password=made-up-secret"  # not a real one
    texts += [" ".join(w + "%%%" for w in rng.choices(words[:40], k=60)) for _ in range(40)]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(0, 120, 3)],
                          "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not kept & {11, 12}
    assert len(kept & set(range(80))) >= 75
    assert len(kept & set(range(80, 120))) <= 2
