"""Quality sampling, decontamination, page texts and sharding on made-up rows."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from vetline.llm import sharding
from vetline.llm.decontamination import leaked_items, tile, without_leaks
from vetline.llm.importance import importance_sample, keep_sampled, kth_largest
from vetline.llm.page_layouts import made_up_pages
from vetline.llm.page_text import default_model, extract_text, main_texts
from vetline.llm.page_tree import PageTree

LABELS = "doc_id long, quality int, toxic int"
WORDS = [f"word{i}" for i in range(200)]


def test_quality_sample_separates_held_out_documents(spark, corpus):
    rng = random.Random(6)
    good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(150)]
    poor = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS[:40], k=80)) for _ in range(50)]
    documents = corpus([*good, *poor, None, ""])
    labels = spark.createDataFrame(
        [(i, int(i < 150), None) for i in range(0, 200, 2)] + [(0, 1, 0), (None, 1, 0), (9, None, 0)],
        LABELS)
    kept = {r.doc_id for r in importance_sample(documents, labels).filter("kept").collect()}
    assert len(kept & set(range(1, 150, 2))) >= 73  # unlabelled good documents, of 75
    assert len(kept & set(range(151, 200, 2))) <= 1
    assert keep_sampled(documents, labels).columns == documents.columns


def test_quality_sample_rejects_toxic_documents_of_good_quality(spark, corpus):
    # Made up: "vile" and "foul" stand for toxic words in otherwise good texts.
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(400)]
    texts[:100] = [f"{t} vile {t} foul" for t in texts[:100]]
    labels = spark.createDataFrame([(i, 1, int(i < 100)) for i in range(0, 400, 2)]
                                   + [(400, 0, 0), (401, 0, 0), (402, 0, 0), (403, 0, 0)], LABELS)
    documents = corpus([*texts, *["!! ?? " * 80] * 4])
    kept = {r.doc_id for r in importance_sample(documents, labels).filter("kept").collect()}
    assert not kept & set(range(1, 100, 2))  # unlabelled
    assert len(kept & set(range(101, 400, 2))) >= 140  # of 150


def test_quality_sample_keeps_all_without_labels(spark, corpus):
    nothing = spark.createDataFrame([], LABELS)
    assert importance_sample(corpus(["a", None]), nothing).filter("kept").count() == 2
    assert importance_sample(corpus([]), nothing).count() == 0


def test_kth_largest(spark):
    rng = random.Random(8)
    values = [rng.choice([rng.random(), rng.gauss(0, 1e6), 0.5]) for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 250, 500):
        assert kth_largest(frame, "x", k, bins=16) == sorted(values, reverse=True)[k - 1]


def test_leaks_are_found_in_any_order_of_passages(spark, corpus):
    item = WORDS[:30]
    noise = WORDS[100:160]
    texts = [" ".join(noise + item + noise),  # whole
             " ".join(item[15:] + noise + item[:15]).upper() + ".",  # in another order
             " ".join(noise + item[:20]),  # two thirds only
             " ".join(w for pair in zip(item, noise) for w in pair), None, "", " ".join(item * 40)]
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None), (None, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.tiles, r.coverage)
             for r in leaked_items(corpus(texts), items).collect()}
    assert found == {(0, 5): (1, 1.0), (1, 5): (2, 1.0), (6, 5): (1, 1.0)}
    clean = without_leaks(corpus(texts), items)
    assert {r.doc_id for r in clean.collect()} == {2, 3, 4, 5}
    assert leaked_items(corpus([]), items).count() == 0
    assert leaked_items(corpus(texts), items.limit(0)).count() == 0


def test_tiles_take_the_longest_match_first():
    # Item words 0-9 appear in order at 100 and words 4-6 once more at 50.
    hits = [(100 + i, i) for i in range(6)] + [(50, 4)]
    assert tile(hits) == [(100, 0, 10)]


def test_page_model_on_unseen_layouts(spark):
    pages = made_up_pages(200, seed=12345)
    found = main_texts([html for html, _ in pages], default_model())
    blocks = [(set(a.split("\n\n")), set(b.split("\n\n"))) for a, (_, b) in zip(found, pages)]
    right = sum(len(a & b) for a, b in blocks)
    assert right / sum(len(a) for a, _ in blocks) > 0.97
    assert right / sum(len(b) for _, b in blocks) > 0.95


def test_page_text_of_one_page_and_of_odd_ones(spark):
    html = ("<html><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>"
            "three<p>Four <b>five</b>.</article><div class=ad>Buy</div><footer>&copy; x</footer>")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p><<</"), (5, "u", "<script>x")]
    found = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\n\nOne two three\n\nFour five."
    assert found[2] == found[3] == found[5] == ""


def test_text_after_an_open_head_is_read():
    head = "<html><head><meta charset=utf-8><title>T</title><script>x</script><noscript><p>n</noscript>"
    for page in ("<h1>A</h1><p>One", "<img src=x><h1>A</h1><p>One", "<div>A</div>One",
                 "A<p>One", "</head><h1>A</h1><p>One", "<body><h1>A</h1><p>One"):
        assert [text for _, text in PageTree(head + page).blocks] == ["A", "One"], page


def test_formulas_stay_in_their_paragraph():
    html = ("<p>So <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn>"
            "</msup></mrow><annotation encoding=application/x-tex>E=mc^2</annotation></semantics>"
            "</math> holds.<p><math><mtable><mtr><mtd>1</mtd><mtd>2</mtd></mtr></mtable></math>")
    assert [text for _, text in PageTree(html).blocks] == ["So E=mc2 holds.", "1 2"]


def test_shards_are_balanced_and_their_places_have_no_gaps(spark, corpus, scratch_dir):
    rng = random.Random(9)
    documents = corpus([None, "", *("é" * rng.randint(0, 400) for _ in range(600))])
    rows = sharding.assign_shards(documents, scratch_dir, slots=256, shards=4).collect()
    assert len(rows) == 602
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 4
    for shard in range(4):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_only_what_does_not_fit(spark):
    first = sharding.first_map(spark, slots=40, shards=4)
    even = spark.range(40).select(F.col("id").cast("int").alias("virtual_slot"),
                                  F.lit(10).alias("size"), F.lit(1).alias("records"))
    same = sharding.rebalance(first, even, 4)
    assert same.join(first, ["virtual_slot", "shard"]).count() == 40
    heavy = even.withColumn("size", F.when(F.col("virtual_slot") == 0, 90).otherwise(10))
    moved = sharding.rebalance(first, heavy, 4).select("virtual_slot", "shard", "size")
    loads = [r[0] for r in moved.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert sorted(loads) == [120, 120, 120, 120]
    assert moved.join(first, ["virtual_slot", "shard"]).count() >= 33


def test_sharding_an_empty_table(corpus, scratch_dir):
    assert sharding.assign_shards(corpus([]), scratch_dir).count() == 0


def test_page_trees_of_extreme_pages():
    start = time.monotonic()
    assert PageTree("<div>" * 20_000 + "x").blocks == [(20_000, "x")]
    assert PageTree("<table><td>" + "<div>" * 20_000 + "x").blocks == [(20_002, "x")]
    assert PageTree("<p>x" + "<!-- a " * 20_000).blocks == [(1, "x")]
    assert len(PageTree("<a " * 20_000).blocks) == 1
    assert time.monotonic() - start < 20
    for odd in ("a<![ 1 ]>b", "a<![x[ 1 ]>b", "a<!-->b", "a<!-- > --!>b", "<!--->ab"):
        assert [text for _, text in PageTree(odd).blocks] == ["ab"], odd
