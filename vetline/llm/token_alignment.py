"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE tokenizer ("A") and a sentencepiece model ("B") cut a text differently. Where
a token of each ends at the same byte, the text splits into groups of tokens that spell the
same bytes, and the two tokens that end there are linked. How often an id of B is linked with
an id of A over the whole corpus tells which ids stand for each other, for example when a
model's embeddings are carried over to another vocabulary.

Both libraries report the span of each token: `tokenizers` in characters, sentencepiece in
bytes. In ASCII text these spans are the cuts. A character of several bytes may be spread over
several tokens, all of which report the whole character or nothing; there the decoded bytes of
the tokens give the exact ends.

Neither tokenizer merges across a single space between visible characters, so texts are
encoded piece by piece, and each worker keeps the alignments of short pieces.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vetline.llm.tokenizer_files import LatinWords, share_tokenizer
from vetline.operators.lineage import LineageCutter

#: Pairs of ids whose counts are sent to every task (about 40 MB); others are joined.
FREQUENT_PAIRS = 1 << 20
#: Pieces in a generation of a worker's memory, which holds two (about 250 MB), and their
#: longest size.
GENERATION = 300_000
LONGEST_KEPT = 100
#: Pieces encoded in one call, characters of text split and links counted at a time.
ENCODED_PIECES = 1000
BLOCK_CHARACTERS = 1 << 21
BLOCK_LINKS = 1 << 20

# A space between visible characters; the pattern starts with the space, which is quick to find.
_PIECE_START = re.compile(r" (?<=\S )(?=\S)")
_LATIN_LETTERS = re.compile("[A-Za-zß-öø-ÿ]+")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
SPACE_MARK = "▁"

#: A short word that stands before marks and line ends while these are encoded.
STAND_IN = "a"

#: Ids of A, ids of B, groups as text, and the linked pairs as `a * size of B + b`, packed.
Aligned = tuple[int, int, str, bytes]
#: Tokens of each piece, all tokens' ids and where they end in their piece.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]
#: What follows a token in the groups' text: another of its side, the other side, the next
#: group, the next piece.
SEPARATORS = np.array([",", "|", ";", "\n"], object)


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece token: its text with marks as spaces, or one raw byte."""
    raw = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(raw[1], 16)]) if raw else piece.replace(SPACE_MARK, " ").encode()


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters are themselves, the other bytes follow from U+0100 in their order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts; remembers the alignments of short pieces. Pieces stand for themselves with
    the space before them."""

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)  # its own, for the setting below
        self.first.encode_special_tokens = True  # their strings are ordinary text
        self.latin = LatinWords(self.first)
        self.second = SentencePieceProcessor(model_proto=model)
        level = byte_level()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for spelled, token in self.first.get_vocab(with_added_tokens=False).items():
            if all(c in level for c in spelled):
                self.first_bytes[token] = bytes(map(level.__getitem__, spelled))
        self.size = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.size)]
        self.second_bytes = [piece_bytes(p) for p in pieces]
        self.first_lengths = np.array(list(map(len, self.first_bytes)))
        self.second_lengths = np.array(list(map(len, self.second_bytes)))
        self.written = np.array(
            list(map(str, range(max(len(self.first_bytes), self.size)))), object)
        #: The narrowest type that holds any pair.
        self.kind = np.uint32 if len(self.first_bytes) * self.size < 1 << 32 else np.int64
        self.word_and_tail = self._parts(pieces)
        self.young: dict[str, Aligned | None] = {}
        self.old: dict[str, Aligned | None] = {}
        [self.stand_in] = self._encode([STAND_IN])

    @staticmethod
    def _parts(pieces: list[str]) -> re.Pattern:
        """Matches a word and what follows it, from a mark or line end on that neither tokenizer
        ever merges with a letter before it."""
        merged = {after for p in pieces for letter, after in zip(p, p[1:]) if letter.isalpha()}
        apart = "".join(c for c in string.punctuation + "\n" if c not in merged)
        return re.compile(f"({_LATIN_LETTERS.pattern})([{re.escape(apart)}].*)", re.DOTALL)

    def _first_spans(self, words: list[str], others: list[str]) -> Spans:
        """A's tokens, which end in characters. Words of letters go straight to the tokenizer's
        model, which is faster than all its steps."""
        counts, ids, ends = [], [], []
        tokenize, spelled = self.latin.model.tokenize, self.latin.spelled
        space = spelled[ord(" ")]
        for word in words:
            tokens = tokenize(space + (word if word.isascii() else word.translate(spelled)))
            counts.append(len(tokens))
            ids += [t.id for t in tokens]
            ends += [t.offsets[1] - 1 for t in tokens]  # the spelled space has two bytes
        for found in self.first.encode_batch([" " + p for p in others], add_special_tokens=False):
            counts.append(len(found))
            ids += found.ids
            ends += [end for _, end in found.offsets]
        return np.array(counts, np.int64), np.array(ids, np.int64), np.array(ends, np.int64)

    def _second_spans(self, pieces: list[str]) -> Spans:
        """B's tokens, which end in bytes."""
        counts, ids, ends = [], [], []
        for found in self.second.encode(pieces, return_type="offset_mapping", return_bytes=True,
                                        num_threads=1):
            counts.append(len(found["ids"]))
            ids += found["ids"]
            ends += [end for _, end in found["offsets"]]
        return np.array(counts, np.int64), np.array(ids, np.int64), np.array(ends, np.int64) + 1

    def _encode(self, pieces: list[str]) -> list[Aligned | None]:
        """Aligns the tokens of pieces, all at once. None for a piece that a tokenizer changes,
        so that its tokens spell other bytes."""
        is_word = list(map(_LATIN_LETTERS.fullmatch, pieces))
        order = [i for i, w in enumerate(is_word) if w] + [i for i, w in enumerate(is_word) if not w]
        n_words = len(pieces) - is_word.count(None)
        pieces = [pieces[i] for i in order]
        wholes = [b" " + p.encode() for p in pieces]
        sizes = np.array(list(map(len, wholes)), np.int64)
        wide = sizes > np.array(list(map(len, pieces))) + 1  # tokens may end inside a character

        sides = ((*self._first_spans(pieces[:n_words], pieces[n_words:]), self.first_bytes,
                  self.first_lengths),
                 (*self._second_spans(pieces), self.second_bytes, self.second_lengths))
        same = np.ones(len(pieces), bool)
        for counts, ids, _, token_bytes, lengths in sides:
            spelled = b"".join([token_bytes[i] for i in ids.tolist()])
            stops = np.concatenate([[0], np.cumsum(lengths[ids])])[np.cumsum(counts)].tolist()
            same &= [spelled[i:j] == whole for i, j, whole in zip([0, *stops], stops, wholes)]
        sizes, wide = sizes[same], wide[same]
        stops = np.cumsum(sizes)

        def side(counts, ids, ends, _, lengths) -> tuple[np.ndarray, ...]:
            """Tokens per unchanged piece, the tokens' ids and the bytes where they end."""
            kept = np.repeat(same, counts)
            counts, ids = counts[same], ids[kept]
            ends = ends[kept] + np.repeat(stops - sizes, counts)
            return counts, ids, np.where(np.repeat(wide, counts), np.cumsum(lengths[ids]), ends)

        (n_a, a_ids, a_ends), (n_b, b_ids, b_ends) = (side(*s) for s in sides)
        ends_a, ends_b = np.zeros((2, sizes.sum() + 1), bool)
        ends_a[a_ends], ends_b[b_ends] = True, True
        a_last, b_last = ends_b[a_ends], ends_a[b_ends]  # the last tokens of each group
        links = (a_ids[a_last] * self.size + b_ids[b_last]).astype(self.kind).tobytes()

        # Groups as text: A's tokens before B's in each, every token followed by its separator.
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        after = np.concatenate([np.where(a_last, 1, 0), np.where(b_last, 2, 0)])
        after[len(a_ids) + np.cumsum(n_b) - 1] = 3
        by_group = np.argsort(group, kind="stable")
        texts = np.empty((len(by_group), 2), object)
        texts[:, 0] = self.written[np.concatenate([a_ids, b_ids])[by_group]]
        texts[:, 1] = SEPARATORS[after[by_group]]
        groups = "".join(texts.ravel().tolist()).split("\n")

        linked = (np.cumsum(ends_a & ends_b)[stops] * np.dtype(self.kind).itemsize).tolist()
        aligned: list[Aligned | None] = [None] * len(pieces)
        places = np.array(order, np.int64)[same].tolist()
        for at, a, b, text, i, j in zip(places, n_a.tolist(), n_b.tolist(), groups, [0, *linked], linked):
            aligned[at] = a, b, text, links[i:j]
        return aligned

    def _joined(self, word: Aligned | None, tail: Aligned | None) -> Aligned | None:
        """The alignment of a word and a tail, which is aligned behind the stand-in."""
        if word is None or tail is None:
            return None
        a, b, groups, links = self.stand_in
        return (word[0] + tail[0] - a, word[1] + tail[1] - b, word[2] + tail[2][len(groups):],
                word[3] + tail[3][len(links):])

    def _remembered(self, pieces: Iterable[str], known: dict[str, Aligned | None]) -> set[str]:
        """Adds the pieces in memory to `known`; returns the others."""
        missing = set()
        for piece in pieces:
            if piece in self.young:
                known[piece] = self.young[piece]
            elif piece in self.old:
                known[piece] = self.young[piece] = self.old[piece]
            else:
                missing.add(piece)
        return missing

    def align(self, pieces: list[str]) -> list[Aligned | None]:
        """The alignment of each piece; None for one that a tokenizer changes. A word and what
        follows it are aligned apart, since either comes back more often than both together."""
        known: dict[str, Aligned | None] = {}
        missing = self._remembered(pieces, known)
        parts = {p: (m[1], STAND_IN + m[2]) for p in missing
                 if (m := self.word_and_tail.fullmatch(p)) and m[1] != STAND_IN}
        plain = missing - parts.keys()
        plain = list(plain | self._remembered({*chain(*parts.values())} - plain, known))
        for at in range(0, len(plain), ENCODED_PIECES):
            some = plain[at:at + ENCODED_PIECES]
            known.update(zip(some, self._encode(some)))
        known.update({p: self._joined(known[word], known[tail])
                      for p, (word, tail) in parts.items()})
        self.young.update({p: known[p] for p in chain(plain, parts) if len(p) <= LONGEST_KEPT})
        if len(self.young) > GENERATION:
            self.young, self.old = {}, self.young
        return [known[p] for p in pieces]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def aligned_texts(texts: list[str], aligner: Aligner) -> Iterator[list[Aligned] | None]:
    """The alignments of each text's pieces; None for an empty text, or one that a tokenizer
    changes. Each different piece is looked up once."""
    split = [_PIECE_START.split(t) if t else [] for t in texts]
    pieces = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
    known = aligner.align(pieces.dictionary.to_pylist())
    found = map(known.__getitem__, pieces.indices.to_numpy().tolist())
    for size in map(len, split):
        aligned = list(islice(found, size))
        yield None if not aligned or None in aligned else aligned


def aligned_tokens(documents: DataFrame, definition: Broadcast, model: Broadcast) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links) per document. `links` holds the pairs
    of ids that end together, in the order of the text, in the aligner's `kind` of integer."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def described(found: list[Aligned] | None, kind: type) -> tuple:
        if not found:
            return 0, 0, 0, "", b""
        n_a, n_b, groups, pairs = zip(*found)
        links = b"".join(pairs)
        return (sum(n_a), sum(n_b), len(links) // np.dtype(kind).itemsize,
                hashlib.sha256(";".join(groups).encode()).hexdigest(), links)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            for block in _blocks(batch, pc.utf8_length(batch["text"]), BLOCK_CHARACTERS):
                rows = [described(found, aligner.kind)
                        for found in aligned_texts(block["text"].to_pylist(), aligner)]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], *columns],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def _blocks(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in blocks of rows whose sizes add up to little more than `most`."""
    start, size = 0, 0
    for i, length in enumerate(sizes.to_pylist()):
        size += length
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _linked_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _blocks(batch, batch["n_groups"], BLOCK_LINKS)


def _links(batch: pa.RecordBatch, kind: type) -> np.ndarray:
    """All links of a batch."""
    return np.frombuffer(b"".join(batch["links"].to_pylist()), kind).astype(np.int64)


def pair_counts(aligned: DataFrame, kind: type, second_size: int) -> DataFrame:
    """(pair, n, best) over all documents: how often a pair is linked, and whether no other
    pair of the same id of B is linked more often. Tasks count their pairs before the shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _linked_blocks(batches):
            pairs, n = np.unique(_links(batch, kind), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n.astype(np.int64)})

    counts = (aligned.select("n_groups", "links").mapInArrow(counted, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("b", F.col("pair") % second_size))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # a row per id of B at most
    return counts.join(F.broadcast(most), "b").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, size: int) -> int:
    """The smallest power of two such that at most `size` pairs are linked so often."""
    bits = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()  # 64 rows at most
    taken, least = 0, 64
    for length, n in sorted(((r["bits"], r["count"]) for r in bits), reverse=True):
        if (taken := taken + n) > size:
            break
        least = length
    return 1 << min(least - 1, 62)


def token_alignment(documents: DataFrame, tokenizer_file: str, model_file: str,
                    frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    A is the byte-level BPE of `tokenizer_file` over a space and the text, B the sentencepiece
    model of `model_file` over the text, to which it adds the space. `n_best` counts the links
    whose pair is the most frequent one of its id of B in all documents, ties included, and
    `count_sum` adds up the pairs' corpus-wide counts over the links. `groups_sha256` is the
    checksum of the groups, written as "a1,a2|b1;a3|b2,b3".

    A text that is null, empty or changed by a tokenizer, so that its tokens spell other bytes,
    has no tokens: zeros and an empty checksum. Repeated rows each get a row and count each
    time. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    definition = share_tokenizer(spark, tokenizer_file)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    aligner = Aligner(definition.value, model.value)
    kind = aligner.kind
    # Links take more room than texts; tasks need the memory for their tokenizers.
    with LineageCutter(spark, "token_alignment", StorageLevel.DISK_ONLY) as cut:
        rows = cut(aligned_tokens(documents, definition, model)
                   .withColumn("row", F.monotonically_increasing_id()), keep=True)
        counts = cut(pair_counts(rows, kind, aligner.size), keep=True)
    least = _frequent(counts, frequent_pairs)
    table = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    # The last entry is above all pairs, so that each link has a place in the table.
    shared = spark.sparkContext.broadcast(tuple(
        np.append(table[c].to_numpy(), end)
        for c, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False))))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in _linked_blocks(batches):
            links = _links(batch, kind)
            stops = np.concatenate([[0], np.cumsum(batch["n_groups"].to_numpy())])

            def before(values: np.ndarray) -> np.ndarray:
                """Sums of the values before each row, and of all."""
                return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[stops]

            at = np.searchsorted(pairs, links)
            hit = pairs[at] == links
            rare = pa.ListArray.from_arrays(pa.array(before(~hit), pa.int32()), pa.array(links[~hit]))
            names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(np.diff(before(best[at] & hit))),
                 pa.array(np.diff(before(n[at] * hit))), rare], [*names, "n_best", "count_sum", "rare"])

    found = rows.mapInArrow(summed, "row long, doc_id long, n_a long, n_b long, n_groups long, "
                                    "groups_sha256 string, n_best long, count_sum long, rare array<long>")
    if not counts.filter(F.col("n") < least).isEmpty():
        rare = (found.select("row", F.explode("rare").alias("pair"))
                .join(counts.filter(F.col("n") < least), "pair").groupBy("row")
                .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum")))
        found = found.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                        "n_best", "count_sum", "groups_sha256")
