"""Token counts per document by a two-tier lookup, without shuffling any pre-token.

Byte-level BPE never merges across the pieces that white space cuts a text into, so a
text's token count is the sum over its pieces. Most pieces are repeats of few words:

* tier one is a compact table of the corpus's most frequent pieces with their token counts,
  found by small sketches over all documents and broadcast to every task;
* tier two is a cache in each Python worker; only pieces in neither are encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetline.llm.tokenizer_files import (LatinWords, added_tokens, load_tokenizer,
                                         share_tokenizer, stem)

#: Entries in the broadcast table (about 1 MB), and the sketches that one task merges to find them.
FREQUENT_PIECES = 10_000
MERGED_SKETCHES = 16
#: Pieces a worker remembers before it starts afresh; about 300 MB.
CACHED_PIECES = 2_000_000
TOKEN_LIMIT = 512

# A space followed by a visible character starts a new pre-token that owns the space,
# whatever stands before it.
_PIECE_START = re.compile(r" (?=\S)")


def frequent_pieces(documents: DataFrame, size: int = FREQUENT_PIECES) -> list[str]:
    """The most frequent space-separated pieces of all documents, at most `size`, most frequent
    first. Each task sums up all its texts in a sketch of bounded size, and a task merges few
    sketches at a time, so none reads more in a larger corpus."""
    tracked = 4 * size
    pieces = documents.select(F.spark_partition_id().alias("part"),
                              F.explode(F.split("text", " ")).alias("piece"))
    sketches = pieces.filter(F.length("piece") < 100).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("sketch"))
    merged = F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    parts = max(documents.rdd.getNumPartitions(), 2)
    while parts > 1:
        parts = math.ceil(parts / MERGED_SKETCHES)
        sketches = sketches.groupBy((F.col("part") % parts).alias("part")).agg(merged)
    top = sketches.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {size})")).alias("top"))
    return [row["item"] for row in top.select("top.item").collect() if row["item"]]


def _sizes(tokenizer: Tokenizer, pieces: list[str]) -> list[int]:
    """Tokens of each piece with the space before it."""
    encoded = tokenizer.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)
    return [len(e) for e in encoded]


class RarePieces(dict):
    """Tier two: token counts of pieces by text, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.latin = tokenizer, LatinWords(tokenizer)
        self.marks: dict[str, int] = {}  # tokens of punctuation after a word

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, piece: str) -> int:
        if len(self) + len(self.marks) >= CACHED_PIECES:
            self.clear()
            self.marks.clear()
        word = stem(piece)
        if word is not piece:
            marks = piece[len(word):]
            if marks not in self.marks:
                self.marks[marks] = self._encoded(marks)
            count = self[word] + self.marks[marks]
        elif (found := self.latin.ids(piece, " ")) is not None:
            count = len(found)
        else:
            count = self._encoded(" " + piece)
        self[piece] = count
        return count


class PieceCounter(dict):
    """Tier one: token counts of the frequent pieces; others are looked up in tier two."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int],
                 rare: RarePieces | None = None):
        super().__init__(frequent)
        self.tokenizer = tokenizer
        self.special = added_tokens(tokenizer)
        self.rare = RarePieces(tokenizer) if rare is None else rare

    def __missing__(self, piece: str) -> int:
        return self.rare[piece]

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):  # such strings cut the text differently
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *pieces = _PIECE_START.split(text)
        start = len(self.tokenizer.encode(first, add_special_tokens=False)) if first else 0
        return start + sum(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def rare_pieces(definition: str) -> RarePieces:
    """The worker's tier two for a tokenizer definition; it serves all later tasks."""
    return RarePieces(load_tokenizer(definition))


def token_counts(documents: DataFrame, tokenizer_file: str, token_limit: int = TOKEN_LIMIT,
                 frequent_size: int = FREQUENT_PIECES) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per document.

    `tokenizer_file` is a byte-level BPE definition of the `tokenizers` library; counts equal
    the library's own, without begin, end or padding tokens. A null text counts as empty:
    no bytes and no tokens. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    definition = share_tokenizer(spark, tokenizer_file)
    pieces = frequent_pieces(texts, frequent_size)
    sizes = _sizes(load_tokenizer(definition.value), pieces)
    frequent = spark.sparkContext.broadcast(dict(zip(pieces, sizes)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounter(load_tokenizer(definition.value), frequent.value,
                             rare_pieces(definition.value)).count
        for batch in batches:
            tokens = pa.array([count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text") \
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > token_limit)
