"""Runnable corpus jobs: each takes a Spark session and the folder holding the tables
`documents`, `embeddings`, `pages`, `benchmark` and `labels`, and returns a DataFrame.

They run the operators of this package over whole tables with their default parameters and
reduce long results, such as texts and spans, to counts and checksums where that suffices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.llm import (decontamination, embedding_dups, importance, line_quality, packing,
                         page_text, pii, secret_scan, sharding, simhash, token_alignment,
                         token_counts, vector_codes)
from vetline.llm.span_digest import digest_spans
from vetline.llm.tokenizer_files import tokenizer_path
from vetline.sinks.locations import job_root

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the corpus below `base`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint (16 hex digits) and near-duplicate component."""
    found = simhash.near_duplicates(corpus_table(spark, base, "documents"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(corpus_table(spark, base, "documents"),
                                     tokenizer_path("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts, a checksum and all spans."""
    found = secret_scan.secret_spans(corpus_table(spark, base, "documents"))
    return digest_spans(found, tuple(r.kind for r in secret_scan.BASE_RULES))


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Each document's importance weight and whether the quality sample holds it."""
    return importance.importance_sample(corpus_table(spark, base, "documents"),
                                        corpus_table(spark, base, "labels"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's number of near duplicates and their component."""
    return embedding_dups.near_embeddings(corpus_table(spark, base, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.leaked_items(corpus_table(spark, base, "documents"),
                                        corpus_table(spark, base, "benchmark"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    texts = page_text.extract_text(corpus_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048."""
    return packing.pack_documents(corpus_table(spark, base, "documents"),
                                  tokenizer_path("word_bpe_49k.json"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts, a checksum and all spans."""
    return digest_spans(pii.personal_data(corpus_table(spark, base, "documents")), pii.BASE_KINDS)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shard and its place there; shards are balanced by bytes. Every run
    stores its slot maps in a folder of its own."""
    folder = f"{job_root(spark, 'shard_maps')}/{uuid.uuid4().hex}"
    placed = sharding.assign_shards(corpus_table(spark, base, "documents"), folder)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's code of four bytes and its error, with the codebooks' checksum."""
    return vector_codes.vector_codes(corpus_table(spark, base, "embeddings"))


def aligned_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """How each document's tokens of a byte-level tokenizer line up with those of a
    sentencepiece model."""
    return token_alignment.token_alignment(
        corpus_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model"))


def judged_lines(spark: SparkSession, base: str) -> DataFrame:
    """Measures of each document and whether enough of it is left once bad lines are removed."""
    return line_quality.judged_documents(corpus_table(spark, base, "documents")).drop("cleaned")
