"""Product quantisation of vectors in exact integer arithmetic, with LAESA pruning.

Vectors become integers and are cut into equal parts. Each part position has a codebook; a
vector's code names the nearest entry for each of its parts. Codebooks are refined in a few
rounds, each of which assigns all parts and moves every entry to the mean of its parts.

LAESA ("linear approximating and eliminating search algorithm") saves most of the distance
evaluations: the distances from every part to a few fixed pivots are computed once and
stored. In each round only the entries' distances to the pivots are new, and the difference
of the two is a lower bound for the distance between part and entry. Entries are visited in
the order of their bounds, and none is evaluated whose bound reaches the best distance found.

Spark holds the vectors, runs the rounds and adds up the means. The driver sees codebooks
only, whose size is fixed by the number of entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.operators.hot_keys import join_per_key
from vetline.operators.lineage import LineageCutter

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 8
#: Scaled components beyond this count as this, so that squared distances stay below 2^63.
LARGEST = 1 << 24
#: Parts compared at a time, and entries evaluated before the bounds are looked at again.
BLOCK_ROWS = 2048
WAVE = 16


def choose_pivots(entries: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: each next one has the largest sum of distances to those
    chosen before, the first one starts."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(pivots, len(entries)):
        total += np.sqrt(((entries - entries[chosen[-1]]) ** 2).sum(1))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """[row, pivot]: Euclidean distances rounded down."""
    squares = ((rows[:, None] - pivots[None]) ** 2).sum(2)
    down = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    down -= down * down > squares  # where the square root was rounded up
    return down + ((down + 1) * (down + 1) <= squares)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) nearest to each row; ties go to the lower entry.

    `to_pivots` and `entry_pivots` are the `pivot_distances` of rows and entries. Both are
    rounded down, so a row and an entry are farther apart than their difference minus one.
    """
    bound = np.abs(to_pivots[:, None] - entry_pivots[None]).max(2) - 1
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, order, 1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    index = np.full(len(rows), len(entries))
    open_rows = np.arange(len(rows))
    for at in range(0, len(entries), WAVE):
        least = bound[open_rows, at]
        # The distance exceeds the bound, so an equal one could not even tie.
        open_rows = open_rows[(least < 0) | (least * least < best[open_rows])]
        if not len(open_rows):
            break
        tried = order[open_rows, at:at + WAVE]
        apart = ((rows[open_rows, None] - entries[tried]) ** 2).sum(2)
        least = apart.min(1)
        lowest = np.where(apart == least[:, None], tried, len(entries)).min(1)
        better = (least < best[open_rows]) | (
            (least == best[open_rows]) & (lowest < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = least[better], lowest[better]
    return index, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


class Codebooks:
    """Entries [part, entry, position] and the pivots that the stored distances refer to."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.entry_pivots = [pivot_distances(e, p) for e, p in zip(entries, pivots)]

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """(rows' parts, entries, squared distances) by block; the last two are [part, row]."""
        parts, width = len(self.entries), self.entries.shape[2]
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            rows = _matrix(block["components"]).reshape(-1, parts, width)
            stored = _matrix(block["to_pivots"]).reshape(len(rows), parts, -1)
            found = [nearest(rows[:, p], stored[:, p], self.entries[p], self.entry_pivots[p])
                     for p in range(parts)]
            yield rows, np.array([f[0] for f in found]), np.array([f[1] for f in found])

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def scaled_vectors(embeddings: DataFrame, parts: int = PARTS) -> DataFrame:
    """(vec_id, label, components): usable vectors as integers, filled with zeros up to a
    length that `parts` divides."""
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null"
                    " and not isnan(x) and abs(x) < double('infinity'))")
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * SCALE))).cast("int"))
    missing = F.pmod(-F.size("embedding"), F.lit(parts))
    return embeddings.filter(usable).select(
        "vec_id", "label", F.concat(scaled, F.array_repeat(F.lit(0), missing)).alias("components"))


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds `to_pivots`: the distances of each part to its pivots, part after part."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = pivots.shape
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                rows = _matrix(block["components"]).reshape(-1, parts, width)
                stored = np.concatenate([pivot_distances(rows[:, p], pivots[p])
                                         for p in range(parts)], axis=1)
                column = pa.FixedSizeListArray.from_arrays(
                    pa.array(stored.astype(np.int32).ravel()), stored.shape[1])
                yield block.append_column("to_pivots", column.cast(pa.list_(pa.int32())))

    schema = vectors.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return vectors.mapInArrow(measured, f"{schema}, to_pivots: array<int>")


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: each the mean of the parts nearest to it, rounded down.
    Entries that no part chose stay."""
    parts, size, width = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            for rows, chosen, _ in books.assign(batch):
                for p in range(parts):
                    np.add.at(sums, chosen[p] + p * size, rows[:, p])
                    counts += np.bincount(chosen[p] + p * size, minlength=parts * size)
        used = np.flatnonzero(counts)
        columns = {"entry": used, "n": counts[used],
                   **{f"s{i}": sums[used, i] for i in range(width)}}
        yield pa.RecordBatch.from_pydict(columns)

    positions = [f"s{i}" for i in range(width)]
    totals = vectors.select("components", "to_pivots").mapInArrow(
        summed, ", ".join(f"{c} long" for c in ("entry", "n", *positions)))
    # One row per entry of a codebook, whatever the number of vectors.
    means = totals.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in positions))
    entries = books.entries.reshape(parts * size, width).copy()
    for row in means.collect():
        entries[row["entry"]] = [row[s] // row["n"] for s in positions]
    return entries.reshape(books.entries.shape)


def _label_key(label: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(label).cast("string")), F.lit(""))


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) for every usable vector.

    `code` has two hex digits per part, the number of its nearest entry, and `error` is the sum
    of the squared distances. `label_error` adds up `error` over the vectors of one label,
    null being a label of its own. Codebooks start as the parts of the vectors with the
    smallest vec_ids, all of them if there are fewer than `entries`.

    Left out are vectors that are null, empty or hold null or non-finite components, and those
    not as long as the one with the smallest vec_id. Components beyond 2^24 / 1024 count as
    that. Repeated rows each get a row. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    scaled = scaled_vectors(embeddings, parts)
    start = scaled.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).collect()
    length = len(start[0]["components"]) if start else parts
    first = np.array([r["components"] for r in start if len(r["components"]) == length], np.int64)
    first = first.reshape(-1, parts, length // parts).transpose(1, 0, 2)
    if not first.size:
        return scaled.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                             F.lit(0).cast("long").alias("label_error"),
                             F.lit("").alias("codebooks_sha256")).limit(0)
    pivots = np.array([choose_pivots(part) for part in first])
    with LineageCutter(spark, "vector_codes") as cut:
        vectors = cut(_with_pivots(scaled.filter(F.size("components") == length), pivots))
        books = Codebooks(first, pivots)
        for _ in range(rounds):
            books = Codebooks(_moved(vectors, books), pivots)

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(books.assign(batch))
                codes = np.concatenate([chosen for _, chosen, _ in found], axis=1).T
                error = np.concatenate([apart.sum(0) for _, _, apart in found])
                columns = [batch["vec_id"], batch["label"],
                           pa.array(["".join(f"{c:02x}" for c in code) for code in codes.tolist()]),
                           pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

        kept = vectors.select("vec_id", "label").schema.simpleString()[len("struct<"):-1]
        codes = cut(vectors.mapInArrow(coded, f"{kept}, code: string, error: long")
                    .withColumn("_label", _label_key("label")), keep=True)
        total = codes.count()
    errors = codes.groupBy("_label").agg(F.sum("error").alias("label_error"),
                                         F.count("*").alias("_rows"))
    return join_per_key(codes, errors, "_label", "_rows", total).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
