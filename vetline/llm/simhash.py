"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; two documents are near duplicates when their fingerprints differ
in few bits. The fingerprints form a binary trie. The self-join walks pairs of trie nodes
together from the root, adds one to a pair's error count whenever it takes different
branches, and drops the pair once the count exceeds what its depth allows.

The walk runs as one Spark shuffle plus array operations inside each task:

* The trie is built five times, each time with the bits rotated by one fifth. If two
  fingerprints differ in at most 4 bits, then in one of the rotations the first fifth
  agrees, the first two fifths differ in at most one bit, the first three in at most two
  and so on (the ring form of the pigeonhole principle). That is the allowance by depth.
* Since the first fifth must agree, each subtrie below it is a task's unit of work. A
  subtrie with many fingerprints is cut at the second fifth: each fingerprint joins its own
  lower subtrie and visits those one differing bit away.
* Tasks return spanning links (a member and the smallest of its group), not all pairs, so
  a family of copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.llm.groups import Groups
from vetline.operators.components import connected_components
from vetline.operators.lineage import LineageCutter

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit of each fifth of a fingerprint.
FIFTHS = (0, 13, 26, 39, 52)
#: Distinct fingerprints in one subtrie above which it is cut into lower ones.
SUBTRIE_ROWS = 2000
#: Shingles hashed, and node pairs walked, at a time; bounds a task's memory.
HASH_STEP = 1 << 16
PAIR_STEP = 1 << 20


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text: each word shingle's XXH64 votes on each bit,
    and a bit is set when over half the shingles set it. Words are runs of anything but
    ASCII white space, with A-Z lower-cased. A text with fewer words than a shingle is one
    shingle; a null or wordless text has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - last], ends[last:]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASH_STEP):
        spans = zip(starts[at:at + HASH_STEP].tolist(), ends[at:at + HASH_STEP].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(set_bits.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash): the fingerprint as a signed long, one row per document."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.array([simhash(t, shingle_words) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "simhash": values.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        hashed, "doc_id long, simhash long")


def _allowances(max_bits: int) -> np.ndarray:
    """[rotation, depth]: differing bits allowed among the first `depth` bits."""
    edges = [*FIFTHS, 64]
    widths = [b - a for a, b in zip(edges, edges[1:])]
    table = np.zeros((5, 65), np.int64)
    for r in range(5):
        ring = np.cumsum([0, *(widths[(r + i) % 5] for i in range(5))])
        for depth in range(1, 65):
            fifth = int(np.searchsorted(ring, depth))
            table[r, depth] = fifth * max_bits // 5
    return table


def walk_trie(values: np.ndarray, a: np.ndarray, b: np.ndarray, errors: np.ndarray,
              depth: int, allowed: np.ndarray, max_bits: int, groups: Groups) -> None:
    """Walks pairs of trie nodes together and joins the leaves within `max_bits`.

    `values` are fingerprints in ascending order within each node; `a` and `b` are arrays of
    [first, end) positions, one row per node pair at `depth`, with `errors` bits of
    difference so far. `allowed[row, depth]` bounds the differences at each depth.
    """
    waiting = [(a, b, errors, allowed, depth)]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        a, b, errors, allowed, depth = waiting.pop()
        if len(a) > PAIR_STEP:  # depth first, so few pairs are held at a time
            half = len(a) // 2
            waiting += [(x[:half], y[:half], e[:half], w[:half], depth)
                        for x, y, e, w in [(a, b, errors, allowed)]]
            waiting += [(a[half:], b[half:], errors[half:], allowed[half:], depth)]
            continue
        single = ((a[:, 1] - a[:, 0]) == 1) & ((b[:, 1] - b[:, 0]) == 1)
        if single.any():  # two leaves: their remaining bits are added at once
            i, j = a[single, 0], b[single, 0]
            rest = (values[i] ^ values[j]) << np.uint64(depth) if depth < 64 else np.uint64(0)
            near = errors[single] + np.bitwise_count(rest) <= max_bits
            groups.join(i[near], j[near])
            a, b, errors, allowed = a[~single], b[~single], errors[~single], allowed[~single]
        if not len(a) or depth == 64:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        count = ones[depth]
        middle = [x[:, 1] - (count[x[:, 1]] - count[x[:, 0]]) for x in (a, b)]
        a0, a1 = np.column_stack([a[:, 0], middle[0]]), np.column_stack([middle[0], a[:, 1]])
        b0, b1 = np.column_stack([b[:, 0], middle[1]]), np.column_stack([middle[1], b[:, 1]])
        two = a[:, 0] != b[:, 0]  # a node paired with itself has one mixed child pair
        a = np.concatenate([a0, a1, a0, a1[two]])
        b = np.concatenate([b0, b1, b1, b0[two]])
        errors = np.concatenate([errors, errors, errors + 1, errors[two] + 1])
        allowed = np.concatenate([allowed, allowed, allowed, allowed[two]])
        depth += 1
        keep = ((a[:, 0] < a[:, 1]) & (b[:, 0] < b[:, 1]) & (errors <= allowed[:, depth])
                & ~((a[:, 0] == b[:, 0]) & (a[:, 1] - a[:, 0] == 1)))
        waiting.append((a[keep], b[keep], errors[keep], allowed[keep], depth))


def _subtrie_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Spanning links among the complete subtries in `rows`, sorted by node, guest, bits."""
    values = rows["bits"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    node, guest = rows["node"].to_numpy(), rows["guest"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    ends = np.append(starts[1:], len(node))
    homes = ends - np.add.reduceat(guest.astype(np.int64), starts)
    table = _allowances(max_bits)[(node[starts] >> 59) & 7]
    lower = ((node[starts] >> 58) & 1).astype(bool)
    groups = Groups(len(node))
    # The fifth that starts at bit 52 is one bit shorter, and with it some prefixes.
    short = ((node[starts] >> 59) & 7) >= 3
    for cut, depth in ((~lower, 12), (lower & ~short, 26), (lower & short, 25)):
        own = np.column_stack([starts, homes])[cut]
        many = own[:, 1] - own[:, 0] > 1
        visitors = np.column_stack([homes, ends])[cut]
        visited = (visitors[:, 0] < visitors[:, 1]) & (own[:, 0] < own[:, 1])
        a = np.concatenate([own[many], own[visited]])
        b = np.concatenate([own[many], visitors[visited]])
        errors = np.concatenate([np.zeros(many.sum(), np.int64), np.ones(visited.sum(), np.int64)])
        allowed = np.concatenate([table[cut][many], table[cut][visited]])
        walk_trie(values, a, b, errors, depth, allowed, max_bits, groups)
    ids = rows["id"].to_numpy()
    linked = np.flatnonzero(groups.root != np.arange(len(node)))
    return pd.DataFrame({"src": ids[linked], "dst": ids[groups.root[linked]]})


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Feeds complete subtries to the walk; holds one batch and one subtrie at a time."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        last = rows["node"].iloc[-1]
        cut = int(np.searchsorted(rows["node"].to_numpy(), last))
        if cut or (held and held[-1]["node"].iloc[-1] != last):
            yield _subtrie_links(pd.concat([*held, rows.iloc[:cut]]), max_bits)
            held = []
        held.append(rows.iloc[cut:])
    if held:
        yield _subtrie_links(pd.concat(held), max_bits)


def hamming_links(prints: DataFrame, max_bits: int = MAX_BITS,
                  subtrie_rows: int = SUBTRIE_ROWS) -> DataFrame:
    """(src, dst): links that connect all fingerprints within `max_bits` (0 to 4) bits.

    `prints` holds distinct fingerprints as (id long, simhash long). Two ids are connected
    through the links exactly when a chain of near fingerprints joins them.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    turned = [F.expr(f"shiftleft(simhash, {s}) | shiftrightunsigned(simhash, {64 - s})")
              if s else F.col("simhash") for s in FIFTHS]
    rotated = prints.select("id", F.posexplode(F.array(*turned)).alias("r", "bits")).select(
        "id", "r", "bits",
        F.expr("shiftrightunsigned(bits, if(r = 4, 52, 51))").alias("first"),
        F.expr("shiftrightunsigned(bits, if(r >= 3, 39, 38))").alias("second"))
    # At most 5 x 8192 rows whatever the input, so this table can always be broadcast.
    large = (rotated.groupBy("r", "first").count().filter(F.col("count") > subtrie_rows)
             .select("r", "first", F.lit(True).alias("large")))
    marked = rotated.join(F.broadcast(large), ["r", "first"], "left")
    # A large subtrie's fingerprints go to their own lower subtrie as residents and, as
    # guests, to those whose prefix sets one more bit of the second fifth.
    guests = F.expr("filter(transform(sequence(0, if(r = 3, 11, 12)), b -> second | shiftleft(1L, b)),"
                    " v -> v != second)")
    target = F.when(F.col("large"), F.concat(F.array("second"), guests)).otherwise(
        F.array("first"))
    routed = marked.select("id", "r", "bits", "large", "second",
                           F.posexplode(target).alias("n", "prefix"))
    keyed = routed.select(
        F.expr("shiftleft(cast(r as bigint), 59) | if(large, shiftleft(1L, 58), 0L) | prefix")
        .alias("node"),
        (F.col("n") > 0).alias("guest"),
        # A guest takes on the prefix it visits, so that its bits below sort as one trie.
        # Signed order with the top bit flipped is the unsigned order of the bits.
        F.expr("bits ^ shiftleft(1L, 63) ^ if(n > 0,"
               " shiftleft(prefix ^ second, if(r >= 3, 39, 38)), 0L)").alias("bits"), "id")
    return (keyed.repartition("node").sortWithinPartitions("node", "guest", "bits")
            .mapInPandas(lambda it: _links(it, max_bits), "src long, dst long").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id): each document's fingerprint and the smallest
    doc_id that near-duplicate links reach from it, itself included.

    Null and empty texts share fingerprint 0 and link like any other. A repeated doc_id
    gives a row per occurrence. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    with LineageCutter(spark, "simhash") as cut:
        prints = cut(fingerprints(documents, shingle_words), keep=True)
        distinct = cut(prints.groupBy("simhash").agg(F.min("doc_id").alias("id")), keep=True)
        groups = connected_components(hamming_links(distinct, max_bits))
    named = (distinct.join(groups, distinct["id"] == groups["node"], "left")
             .select("simhash", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")
