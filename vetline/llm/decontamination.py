"""Benchmark items that leaked into documents, found by greedy string tiling.

Tiling covers an item with the longest passages it shares with a document, each word used
once, so a leak is found even if its passages come in another order. An item has leaked if
the tiles cover most of its words.

* Seeds: a running Karp-Rabin hash over windows of five words gives the seeds of items and
  documents. A fixed-size bitmap of the items' seeds tells the tasks that read the documents
  which of their seeds are worth shuffling, and a join on the hash pairs them up.
* Tiles: in each pair of document and item, neighbouring seeds join into matches. The longest
  match is marked first, then the longest of what is left, until none has five words.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
MIN_COVERAGE = 0.8
#: Bits of the bitmap of seeds (4 MB). More seeds only let more documents' seeds through.
FILTER_BITS = 1 << 25
#: Size of one bucket of Spark's bitmap aggregate.
BUCKET_BYTES = 4096
#: Base of the running hash; odd, so that no power of it vanishes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# ASCII punctuation separates words, as white space does.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: str) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation, as UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def running_hashes(words: list[bytes], size: int = SEED_WORDS) -> np.ndarray:
    """Karp-Rabin hash of each window of `size` words, modulo 2**64. Each comes from the one
    before by adding a word and dropping one; here all at once, from running totals."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    values = np.fromiter(map(digest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        hashes = hashes * np.uint64(HASH_BASE) + values[at:at + len(hashes)]
    return hashes


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for item, text in zip(rows["item_id"], rows["text"]):
            words = split_words(text)
            seeds = running_hashes(words)
            yield pd.DataFrame({"seed": seeds.view(np.int64), "item_id": item,
                                "item_at": np.arange(len(seeds)), "item_words": len(words)})


def _seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit per possible seed value modulo FILTER_BITS, set for those that occur; built by
    a distributed aggregate and never larger than FILTER_BITS."""
    bit = F.expr(f"pmod(seed, {FILTER_BITS}) + 1")  # Spark's bitmap buckets count from 1
    parts = seeds.select(bit.alias("bit")).groupBy(
        F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    present = np.zeros((FILTER_BITS // (8 * BUCKET_BYTES), BUCKET_BYTES), np.uint8)
    for part, bits in parts.toLocalIterator():
        present[part - 1] = np.frombuffer(bits, np.uint8)
    return present.reshape(-1)


def tile(hits: list[tuple[int, int]], shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (document position, item position, words) from the seeds that a document
    and an item share, given as pairs of positions."""
    lines = defaultdict(list)
    for document_at, item_at in hits:
        lines[document_at - item_at].append(item_at)
    matches: list[tuple[int, int, int]] = []  # (-words, item position, document position)
    for shift, places in lines.items():
        places = np.unique(places)
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            matches.append((-(len(run) + shortest - 1), int(run[0]), int(run[0]) + shift))
    heapq.heapify(matches)
    in_item, in_document, tiles = set(), set(), []
    while matches:
        words, item_at, document_at = heapq.heappop(matches)
        free = [k for k in range(-words)
                if item_at + k not in in_item and document_at + k not in in_document]
        if len(free) == -words:
            tiles.append((document_at, item_at, -words))
            in_item.update(range(item_at, item_at - words))
            in_document.update(range(document_at, document_at - words))
            continue
        for run in np.split(np.array(free, int), np.flatnonzero(np.diff(free) > 1) + 1):
            if len(run) >= shortest:  # what earlier tiles left of this match
                start = int(run[0])
                heapq.heappush(matches, (-len(run), item_at + start, document_at + start))
    return sorted(tiles)


def _tiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        tiles = [tile([(h["document_at"], h["item_at"]) for h in hits]) for hits in rows["hits"]]
        yield pd.DataFrame({
            "doc_id": rows["doc_id"], "item_id": rows["item_id"], "tiles": [len(t) for t in tiles],
            "coverage": [sum(w for _, _, w in t) / n for t, n in zip(tiles, rows["item_words"])]})


def leaked_items(documents: DataFrame, benchmark: DataFrame,
                 min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, tiles, coverage): each pair of a document and a benchmark item whose
    words are covered to at least `min_coverage` by passages of five or more words that both
    share.

    Null and empty texts, and items of fewer than five words, match nothing. If either table
    is empty, so is the result. A repeated doc_id or item_id counts once.
    """
    spark = documents.sparkSession
    seeds = benchmark.filter("text is not null").select(
        F.col("item_id").cast("long"), "text").mapInPandas(
        _item_seeds, "seed long, item_id long, item_at int, item_words int")
    present = spark.sparkContext.broadcast(_seed_bitmap(seeds))

    def document_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = present.value
        for rows in batches:
            ids, places, found = [], [], []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                hashes = running_hashes(split_words(text))
                bits = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                at = np.flatnonzero(bitmap[bits >> 3] >> (bits & 7) & 1)
                ids.append(np.full(len(at), doc_id))
                places.append(at)
                found.append(hashes[at].view(np.int64))
            yield pd.DataFrame({"seed": np.concatenate(found), "doc_id": np.concatenate(ids),
                                "document_at": np.concatenate(places)})

    held = documents.filter("text is not null").select("doc_id", "text").mapInPandas(
        document_seeds, "seed long, doc_id long, document_at long")
    pairs = held.join(seeds, "seed").groupBy("doc_id", "item_id").agg(
        F.max("item_words").alias("item_words"),
        F.collect_set(F.struct("document_at", "item_at")).alias("hits"),
        F.count_distinct("item_at").alias("seeds"))
    # Each seed adds at most five covered words, so sparse pairs need no tiling.
    likely = pairs.filter(F.col("seeds") * SEED_WORDS >= min_coverage * F.col("item_words"))
    return likely.select("doc_id", "item_id", "item_words", "hits").mapInPandas(
        _tiled, "doc_id long, item_id long, tiles int, coverage double").filter(
        F.col("coverage") >= min_coverage)


def without_leaks(documents: DataFrame, benchmark: DataFrame,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no leaked benchmark item, with all their columns."""
    leaked = leaked_items(documents, benchmark, min_coverage).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
