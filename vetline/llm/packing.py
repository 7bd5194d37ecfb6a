"""Packs tokenised documents into fixed-length training sequences with little padding.

Each task packs its own documents by bounded-space online best fit: it holds a fixed number
of open sequences, puts each piece where the least space would be left, and closes the
fullest sequence when it needs room for a new one. The open sequences are keyed by free
space in a bitset (one Python integer), so the best fit is its lowest set bit at or above
the piece's length. No shuffle is needed and a task's memory does not grow with its input.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetline.llm.tokenizer_files import (LatinWords, added_tokens, load_tokenizer,
                                         share_tokenizer, stem)

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
END_ID = 0
#: Word encodings a worker remembers before it starts afresh; about 400 MB.
CACHED_WORDS = 2_000_000
#: Sequence ids a task can hand out.
IDS_PER_TASK = 1 << 32


class BestFit:
    """Bounded-space online best fit for sequences of `capacity` tokens."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.capacity, self.max_open, self.next_id = capacity, max_open, first_id
        self.spaces = 0  # bit f is set while an open sequence has f tokens free
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.open = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) for a piece of 1 to `capacity` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.max_open:  # the fullest sequence closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, word by word through a cache.

    For tokenizers that lower-case texts, drop white space and never merge across it, so
    that a text's ids are those of its lower-cased words one after another.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.latin = tokenizer, LatinWords(tokenizer)
        self.special = [s.encode() for s in added_tokens(tokenizer)]

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        short = stem(text)
        if short is not text:
            ids = self[short.encode()] + self[text[len(short):].encode()]
        elif (found := self.latin.ids(text)) is not None:
            ids = _packed(found)
        else:
            ids = self._ids(text)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        lowered = text.encode("utf-8", "replace").lower()
        if any(s in lowered for s in self.special):
            # Such strings are tokens of their own, but only as the text spells them.
            return self._ids(text)
        return b"".join(map(self.__getitem__, lowered.replace(b"\n", b" ").split(b" ")))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition; its cache serves all later tasks."""
    return WordEncoder(load_tokenizer(definition))


PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long,"
                " sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str,
                   sequence_tokens: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32 (checksum of its little-endian 32-bit ids), sequence_id and offset.

    A document is its tokens and one end id (0). Only documents longer than a sequence are
    cut. Null and empty texts are the end id alone. Sequence ids are unique but have gaps.
    An empty table gives an empty result.
    """
    definition = share_tokenizer(documents.sparkSession, tokenizer_file)
    end = _packed([END_ID])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(definition.value).encode
        bins = BestFit(sequence_tokens, open_sequences,
                       TaskContext.get().partitionId() * IDS_PER_TASK)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at:at + 4 * sequence_tokens]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                *bins.place(len(part) // 4)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECE_SCHEMA.split(",")])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(packed, PIECE_SCHEMA)
