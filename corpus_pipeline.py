"""Turns a raw corpus into packed training sequences, stage by stage.

Each stage takes (spark, docs, base) and returns a DataFrame. `run` saves every stage's
result as Parquet, so that a lost executor or a later failure repeats one stage only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.llm import decontamination, importance, packing, secret_scan, simhash
from vetline.llm.queries import corpus_table
from vetline.llm.tokenizer_files import tokenizer_path
from vetline.sinks.locations import job_root

MASK = "[secret]"


def judged_apart(docs: DataFrame, keep: Callable[[DataFrame], DataFrame],
                 one_row: bool = False) -> DataFrame:
    """Applies `keep`, which removes documents by doc_id, so that different texts under one
    doc_id are judged separately: all but one of them, and texts without a doc_id, get ids of
    their own meanwhile, larger than others. With `one_row`, one of equal rows stays."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    if repeated.isEmpty():  # reads the ids only
        return keep(docs)
    text = F.xxhash64("text")
    shared = repeated.select(F.col("doc_id").alias("_shared"))
    same = F.equal_null("doc_id", "_shared")
    first = docs.join(shared, same, "left_semi").groupBy(F.col("doc_id").alias("_shared")).agg(
        F.min(text).alias("_first"))
    own = F.when(F.col("_first").isNull() | ((F.col("_first") == text) & F.col("doc_id").isNotNull()),
                 F.col("doc_id")).otherwise(text.bitwiseAND((1 << 62) - 1) + (1 << 62))
    apart = docs.join(first, same, "left").withColumn("_doc_id", F.col("doc_id")).withColumn(
        "doc_id", own).drop("_shared", "_first")
    kept = keep(apart)
    if one_row:
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.withColumn("doc_id", F.col("_doc_id")).select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that the quality sample rejects. Null and empty texts weigh like a
    typical one, repeated rows share a verdict, and an empty table stays empty."""
    labels = corpus_table(spark, base, "labels")
    return judged_apart(docs, lambda rows: importance.keep_sampled(rows, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate component. Rows that
    repeat both doc_id and text count as one document, and one of them stays; so do different
    texts under one doc_id. Null and empty texts are copies of each other."""
    def keep(rows: DataFrame) -> DataFrame:
        groups = simhash.near_duplicates(rows)
        copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
        return rows.join(copies, "doc_id", "left_anti").select(rows.columns)

    return judged_apart(docs, keep, one_row=True)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that contain a benchmark item. Null and empty texts stay, repeated
    rows share a verdict."""
    benchmark = corpus_table(spark, base, "benchmark")
    return judged_apart(docs, lambda rows: decontamination.without_leaks(rows, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces every secret by a mark; all documents stay."""
    return secret_scan.mask_secrets(docs, MASK)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packs the remaining documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret masking", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below `base`; the packed sequences."""
    folder = f"{job_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = corpus_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
