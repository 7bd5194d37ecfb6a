"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over labelled good
documents (the target), one over the whole corpus. A document's importance weight is the
ratio of its probabilities under the two. A sample is then drawn without replacement in
proportion to the weights by Gumbel top-k: each document's log weight gets Gumbel noise and
the largest keys are kept.

The sample is as large as the part of the corpus that resembles the target. Where that ends
is learned from labelled documents that the target model has not seen.

Toxic documents read like good ones apart from a few words, so a mean over the text hides
them. A third model counts the documents labelled toxic that hold each word, and documents
are rejected by their few words that are most typical of toxic ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.operators.lineage import LineageCutter

#: Buckets of hashed n-grams; the size of both models.
BUCKETS = 1 << 16
#: Labelled documents used to fit the target and the cut, at most; 16 bytes each.
LABELLED_ROWS = 50_000
#: Weights are those of a text of this many n-grams, so that length alone decides nothing.
#: Short texts are drawn towards weight one as if they held some neutral n-grams more.
TYPICAL_NGRAMS = 400
NEUTRAL_NGRAMS = 50
#: Rejecting a good document counts as much as keeping this many poor ones.
GOOD_WEIGHT = 4.0
#: A document's toxicity is the sum over this many of its words, the most toxic ones.
TOXIC_WORDS = 3
SEED = 17

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of a text's lower-cased words and punctuation runs, and of neighbouring pairs."""
    tokens = _TOKEN.findall(text.encode("utf-8", "replace").lower())
    single = np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens))
    return np.concatenate([single, single[:-1] * 31 + single[1:]]) % BUCKETS


def _words(buckets: np.ndarray) -> np.ndarray:
    """The different buckets of single words among a text's n-grams."""
    return np.unique(buckets[:(len(buckets) + 1) // 2])


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per bucket that the task has seen: its count in all texts and in the target, and
    the number of all and of toxic documents with such a word."""
    corpus, target, documents, toxic = np.zeros((4, BUCKETS), np.int64)
    for rows in batches:
        for text, wanted, harmful in zip(rows["text"], rows["target"], rows["toxic"]):
            buckets = ngram_buckets(text)
            found, words = np.bincount(buckets, minlength=BUCKETS), _words(buckets)
            corpus += found
            documents[words] += 1
            if wanted:
                target += found
            if harmful:
                toxic[words] += 1
    seen = np.flatnonzero(corpus)
    yield pd.DataFrame({"bucket": seen, "corpus": corpus[seen], "target": target[seen],
                        "documents": documents[seen], "toxic": toxic[seen]})


def log_ratios(counts: pd.DataFrame) -> np.ndarray:
    """Log of target over corpus probability for each bucket, each count plus one. Without a
    target all ratios are one."""
    corpus, target = np.ones(BUCKETS), np.ones(BUCKETS)
    if counts["target"].sum() == 0:
        return np.zeros(BUCKETS)
    corpus[counts["bucket"]] += counts["corpus"]
    target[counts["bucket"]] += counts["target"]
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def toxic_ratios(counts: pd.DataFrame) -> np.ndarray:
    """Log of toxic over corpus frequency for each bucket of words. The toxic count is lowered
    by two standard deviations, so that words seen in few toxic documents prove nothing."""
    ratios = np.zeros(BUCKETS)
    if (total := counts["toxic"].sum()) > 0:
        expected = counts["documents"] * (total / counts["documents"].sum())
        sure = np.maximum(counts["toxic"] - 2 * np.sqrt(counts["toxic"]), 0)
        ratios[counts["bucket"]] = np.log((sure + 0.5) / (expected + 0.5))
    return np.maximum(ratios, 0)


def toxicity(buckets: np.ndarray, ratios: np.ndarray) -> float:
    """Sum of the largest toxic ratios among a text's different words."""
    return float(np.sort(ratios[_words(buckets)])[-TOXIC_WORDS:].sum())


def best_cut(good: np.ndarray, poor: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The log weight from which on documents resemble the target, judged by labelled ones: the
    lowest of the best cuts, half way to the next weight below. Minus infinity if either label
    is missing."""
    if not len(good) or not len(poor):
        return -np.inf
    cuts = np.unique(np.concatenate([good, poor]))
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    kept = 1 - np.searchsorted(np.sort(poor), cuts) / len(poor)
    best = int(np.argmin(good_weight * lost + kept))
    return float(cuts[max(best - 1, 0):best + 1].mean())


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a double column, by histograms of ever narrower ranges. Only
    the bins' counts and bounds reach the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = rows.filter(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / ((high - low) / bins)), F.lit(bins - 1))
        counted = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for found in sorted(counted.collect(), reverse=True):
            if found["n"] >= k:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def importance_sample(documents: DataFrame, labels: DataFrame,
                      labelled_rows: int = LABELLED_ROWS, seed: int = SEED) -> DataFrame:
    """(doc_id, log_weight, kept), one row per document: its log importance weight and
    whether the sample holds it.

    `labels` has (doc_id, quality, toxic); good documents have quality 1 and are not toxic,
    poor ones have quality 0. Up to `labelled_rows` of them are used: half, by a hash of
    doc_id, form the models and the rest set the sample's size and the toxicity from which on
    documents are rejected, whatever their weight. Without usable labels every document is
    kept. Null and empty texts have log weight 0. The draw depends on doc_id and
    `seed` only. An empty table gives an empty result.
    """
    fits = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2)) == 0
    usable = labels.filter(
        "doc_id is not null and (quality in (0, 1) or toxic = 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"),
        F.expr("quality <=> 0").alias("poor"), (F.col("toxic") == 1).alias("toxic"),
        fits.alias("fits"))
    texts = documents.select(F.col("doc_id").cast("long"),
                             F.coalesce("text", F.lit("")).alias("text"))
    with LineageCutter(documents.sparkSession, "importance") as cut:
        chosen = cut(chosen)
        marked = texts.join(F.broadcast(chosen), "doc_id", "left")  # at most labelled_rows
        columns = ("corpus", "target", "documents", "toxic")
        counts = marked.select(
            "text", F.expr("coalesce(good and fits, false)").alias("target"),
            F.expr("coalesce(toxic and fits, false)").alias("toxic")).mapInPandas(
            _counts, "bucket long, " + ", ".join(f"{c} long" for c in columns)).groupBy(
            "bucket").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        ratios = documents.sparkSession.sparkContext.broadcast(
            (log_ratios(counts), toxic_ratios(counts)))

        def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            table, toxic = ratios.value
            for rows in batches:
                found = [(TYPICAL_NGRAMS * table[b].sum() / (len(b) + NEUTRAL_NGRAMS),
                          toxicity(b, toxic)) for b in map(ngram_buckets, rows["text"])]
                rows["log_weight"], rows["toxicity"] = zip(*found) if found else ((), ())
                yield rows[["doc_id", "log_weight", "toxicity"]]

        uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / (1 << 52)
        scored = cut(texts.mapInPandas(weighed, "doc_id long, log_weight double, toxicity double")
                     .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), keep=True)
        judged = scored.join(F.broadcast(chosen.filter("not fits")), "doc_id").toPandas()
    least = best_cut(judged["log_weight"][judged["good"]].to_numpy(),
                     judged["log_weight"][judged["poor"]].to_numpy())
    mildest = best_cut(-judged["toxicity"][judged["good"]].to_numpy(),
                       -judged["toxicity"][judged["toxic"]].to_numpy())
    harmless = -F.col("toxicity") >= mildest
    size = scored.filter(harmless & (F.col("log_weight") >= least)).count()
    threshold = kth_largest(scored.filter(harmless), "key", size) if size else np.inf
    return scored.select("doc_id", "log_weight",
                         (harmless & (F.col("key") >= threshold)).alias("kept"))


def keep_sampled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the importance sample holds, with all their columns."""
    rejected = importance_sample(documents, labels).filter("not kept").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
