"""Token alignment against a plain version that encodes whole texts and compares bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vetline.llm.token_alignment import Aligner, _linked_blocks, token_alignment

TEXTS = [
    None, "", " ", "  ", "a", " a", "a  b", "x  y z ", "it's 'll don't", "a\n\nb \n c\t d\r\n",
    "日本語 🙂🙂 é Ａ", "a mark ▁ that reads as a space", "<s> </s> <unk> <|endoftext|> <0x41>",
    "\x00 \x1c a \x1f", "ﬁ ﬂ é ́ a", "x \u0085 y z", "a" * 3000, "🙂" * 300,
    "the token and the tokens of the text", "the token and the tokens of the text",
]


def plain_alignment(texts, first_file, second_file):
    first = Tokenizer.from_file(first_file)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=second_file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in visible]

    def first_bytes(token):
        codes = map(ord, first.id_to_token(token))
        return bytes(others[c - 0x100] if c >= 0x100 else c for c in codes)

    def second_bytes(token):
        piece = second.id_to_piece(token)
        if second.is_byte(token):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [first_bytes(t) for t in a], [second_bytes(t) for t in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(None)
            continue
        ends = [{len(b"".join(parts[:i + 1])): i for i in range(len(parts))}
                for parts in (a_bytes, b_bytes)]
        groups, links, done = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[done[0]:i], b[done[1]:j])))
            links.append((a[i - 1], b[j - 1]))
            done = i, j
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (
        r[0], r[1], len(r[2]), len(r[3]), sum(counts[k] == most[k[1]] for k in r[3]),
        sum(counts[k] for k in r[3]), hashlib.sha256(";".join(r[2]).encode()).hexdigest())
        for r in rows]


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 20, 0])
def test_alignment_equals_whole_texts(corpus, tokenizer_dir, frequent_pairs):
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = token_alignment(corpus(TEXTS), *files, frequent_pairs).orderBy("doc_id").collect()
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
             for r in rows]
    assert found == plain_alignment(TEXTS, *files)


def test_empty_table(corpus, tokenizer_dir):
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment(corpus([]), *files).collect() == []


def test_links_are_counted_in_small_blocks(corpus, tokenizer_dir, monkeypatch):
    """A task holds the links of few documents at a time, however many a batch has."""
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = Aligner(*(open(f, m).read() for f, m in zip(files, ("r", "rb"))))
    monkeypatch.setattr("vetline.llm.token_alignment.BLOCK_LINKS", 1000)
    links = np.arange(400, dtype=aligner.kind).tobytes()
    batch = pa.RecordBatch.from_pydict({"n_groups": [400] * 50, "links": [links] * 50})
    blocks = list(_linked_blocks(iter([batch])))
    assert sum(b.num_rows for b in blocks) == 50
    assert max(sum(b["n_groups"].to_pylist()) for b in blocks) <= 1400


def test_words_and_what_follows_them(corpus, tokenizer_dir):
    """Words before marks and line ends, known and new, are aligned as in the whole text."""
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ["a.\nThe words, words.\nA a$$$ b's über.%% über", "a. a, a\na wordsж. don't x.ﬁ x\u0085y",
             "don't.\n\nDon't - a's word<s> word_a word(s) word. \n word"]
    rows = token_alignment(corpus(texts), *files).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
            for r in rows] == plain_alignment(texts, *files)
