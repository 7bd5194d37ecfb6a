"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetline.llm.packing import BestFit, WordEncoder, pack_documents
from vetline.llm.token_counts import PieceCounter, frequent_pieces, token_counts

ODD = ["", " ", "  a  b   c ", "a\n\n b \n c", "\t x", " <|endoftext|>  y", "a  <|endoftext|> b",
       "<|ENDOFTEXT|> A", "it's  THEY'LL 'x''s,", "ΟΔΟΣ ΟΔΟΣ. É é", "a\x1c b　 c", "١٢٣, 12.",
       "don't,' we've.'s", "É, é!!! ÷x× ÿ. ß$$$", "x_ _x x__y_ 3rd. 4!", "ªº, étude. ≠", ".."]


def odd_texts():
    rng = random.Random(1)
    letters = " \n\ta1.,'é<|Σ́B"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(3000)]


def test_counts_equal_the_library(corpus, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counter = PieceCounter(library, {})
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), text
    texts = [None, *ODD, "many words " * 400]
    found = sorted(token_counts(corpus(texts), path).collect())
    for row, text in zip(found, texts, strict=True):
        text = text or ""
        tokens = len(library.encode(text, add_special_tokens=False))
        assert row[1:] == (len(text.encode()), tokens, tokens > 512)
    assert token_counts(corpus([]), path).count() == 0


def test_frequent_pieces_come_from_all_documents(spark, corpus):
    """Some words stand in one document only, but often there."""
    own = F.concat(F.lit("word"), F.col("id"), F.lit(" "))
    documents = spark.range(0, 60_000, 1, 40).select(
        F.when(F.col("id") % 3000 == 0, F.repeat(own, 1000)).otherwise("filler").alias("text"))
    first, *others = frequent_pieces(documents, 21)
    assert first == "filler"
    assert set(others) == {f"word{i}" for i in range(0, 60_000, 3000)}
    assert frequent_pieces(corpus([]), 21) == []


def test_word_encoder_equals_the_library(tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    encoder = WordEncoder(library)
    for text in odd_texts():
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        assert encoder.encode(text) == ids.tobytes(), text


def test_packing_places_every_token_once(corpus, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [None, "", "x", *(" ".join(rng.choices("one two three four".split(), k=rng.randint(1, 90)))
                              for _ in range(200))]
    rows = pack_documents(corpus(texts), path, sequence_tokens=32, open_sequences=8).collect()
    places = {}
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        part = ids[row.start:row.start + row.length]
        assert len(part) == row.length and (row.length == 32 or row.start + row.length == len(ids))
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == row.ids_crc32
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 32
    total = sum(r.length for r in rows)
    assert total == sum(len(library.encode(t or "", add_special_tokens=False)) + 1 for t in texts)
    assert len(places) <= 1.1 * total / 32 + 3
    assert pack_documents(corpus([]), path).count() == 0


def test_best_fit_takes_the_tightest_space_and_closes_the_fullest():
    bins = BestFit(capacity=10, max_open=2)
    assert bins.place(6) == (0, 0)
    assert bins.place(7) == (1, 0)
    assert bins.place(3) == (1, 7)  # exactly fills the tighter one
    assert bins.place(5) == (2, 0)
    assert bins.place(9) == (3, 0)  # closes sequence 0, which has least space
    assert bins.place(4) == (2, 5)
