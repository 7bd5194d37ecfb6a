"""Near-duplicate embeddings by counting collisions in sorted one-dimensional projections.

Vectors are projected on many random directions. In each projection they are sorted, and a
vector collides with those inside a window centred on its own value. Pairs that collide in
enough projections are verified by their cosine in double precision.

One projection separates vectors poorly, so each sort also has a cell: the signs of a few
more random projections. A pair collides only inside a cell, which keeps the windows short
as the table grows: cells are added with the number of vectors. How many projections to
sort and how many collisions to ask for follow from the recall wanted for a pair exactly at
the threshold; closer pairs collide more often.

Each task holds one cell, or two blocks of a crowded one. It can count all collisions of a
pair because the directions are fixed, so a pair is verified once, where it first collides,
and no list of pairs is ever shuffled: tasks return links per vector and spanning links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.llm.groups import Groups
from vetline.operators.components import connected_components
from vetline.operators.lineage import LineageCutter

MIN_COSINE = 0.9
RECALL = 0.95
#: Vectors that a cell should hold on average, and a block of a crowded cell.
CELL_ROWS = 250
BLOCK_ROWS = 4000
MIN_COLLISIONS = 2
#: Half a window, in standard deviations of the difference of a pair at the threshold.
WINDOW_SIGMAS = 2.5
#: Query rows compared at a time; bounds a task's memory.
QUERY_ROWS = 256


@dataclass(frozen=True)
class Plan:
    """Sorts to make, sign bits per cell, half window and collisions asked for."""
    sorts: int
    bits: int
    window: float
    collisions: int


def calibrate(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> Plan:
    """The plan with which a pair exactly at `min_cosine` is found with probability `recall`.

    Unit vectors at angle t have equal signs in a random projection with probability
    1 - t / pi, and their projections on a direction of normal components differ by a normal
    value with variance 2 - 2 cos t.
    """
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / CELL_ROWS)))
    same_cell = (1 - math.acos(min_cosine) / math.pi) ** bits
    collide = same_cell * math.erf(WINDOW_SIGMAS / math.sqrt(2))
    sorts = MIN_COLLISIONS
    while sum(math.comb(sorts, k) * collide ** k * (1 - collide) ** (sorts - k)
              for k in range(MIN_COLLISIONS)) > 1 - recall:
        sorts += 1
    return Plan(sorts, bits, WINDOW_SIGMAS * math.sqrt(2 - 2 * min_cosine), MIN_COLLISIONS)


def project(unit: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """(cells, places), both [vector, sort]. The directions depend only on the dimension, so
    every task computes the same ones."""
    random = np.random.default_rng(unit.shape[1])
    cells = np.zeros((len(unit), plan.sorts), np.int64)
    places = np.empty((len(unit), plan.sorts))
    for sort in range(plan.sorts):
        directions = random.standard_normal((unit.shape[1], plan.bits + 1))
        values = unit @ directions
        places[:, sort] = values[:, 0]
        cells[:, sort] = (values[:, 1:] > 0) @ (1 << np.arange(plan.bits))
    return cells, places


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(rows: pd.DataFrame, sort: int, two_blocks: bool, plan: Plan,
           min_cosine: float) -> pd.DataFrame:
    """Links of one task's rows; if it holds two blocks of a cell, those between them."""
    rows = rows.sort_values("id", ignore_index=True)
    unit = _unit(rows["embedding"])
    cells, places = project(unit, plan)
    order = np.argsort(places[:, sort], kind="stable")
    unit, cells, places = unit[order], cells[order], places[order]
    line, copies = places[:, sort], rows["copies"].to_numpy()[order]
    side = rows["side"].to_numpy()[order]
    links, groups = np.zeros(len(rows), np.int64), Groups(len(rows))
    for at in range(0, len(rows), QUERY_ROWS):
        last = min(at + QUERY_ROWS, len(rows))
        # Rows up to the end of the last query's window; each pair is seen from its lower end.
        end = int(np.searchsorted(line, line[last - 1] + plan.window, "right"))
        here = np.abs(line[at:last, None] - line[None, at:end]) <= plan.window
        here &= np.arange(at, end)[None] > np.arange(at, last)[:, None]
        if two_blocks:
            here &= side[at:last, None] != side[None, at:end]
        count = np.zeros(here.shape, np.int16)
        for other in range(plan.sorts):
            hit = cells[at:last, None, other] == cells[None, at:end, other]
            hit &= np.abs(places[at:last, None, other] - places[None, at:end, other]) <= plan.window
            if other < sort:
                here &= ~hit  # the pair is verified where it first collides
            count += hit
        i, j = np.nonzero(here & (count >= plan.collisions))
        i, j = i + at, j + at
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
        i, j = i[near], j[near]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        groups.join(order[i], order[j])
    ids, linked = rows["id"].to_numpy(), np.flatnonzero(links)
    return pd.DataFrame({"id": ids[order[linked]], "links": links[linked],
                         "least": ids[groups.root[order[linked]]]})


def _distinct(vectors: DataFrame) -> DataFrame:
    """(key, id, copies, embedding): one row per different usable vector. Vectors are told
    apart by a 128-bit hash of their components."""
    return vectors.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"),
        F.any_value("embedding").alias("embedding"))


def _tasks(distinct: DataFrame, plan: Plan) -> DataFrame:
    """Each vector once per sort and block pair: sort, cell, dimension, pair, two_blocks, side."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].map(len)):
                cells, _ = project(_unit(rows["embedding"]), plan)
                yield rows.assign(cells=list(cells))

    cells = distinct.select("id", "copies", "embedding").mapInPandas(
        placed, "id long, copies long, embedding array<double>, cells array<long>")
    rows = cells.select("id", "copies", "embedding", F.size("embedding").alias("dimension"),
                        F.posexplode("cells").alias("sort", "cell"))
    cell = ["sort", "cell", "dimension"]
    crowded = (rows.groupBy(*cell).count().filter(F.col("count") > BLOCK_ROWS)
               .select(*cell, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocked = (rows.join(crowded, cell, "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)")))
    return blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "id", "copies", "embedding", *cell, F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("side"))


def near_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE,
                    recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per vector.

    n_links counts the other vectors found with a cosine of `min_cosine` or more;
    component_id is the smallest vec_id reachable by such links, itself included; kept marks
    the vectors that are their component's smallest. No pair below `min_cosine` is linked.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, as do vectors of different lengths. An empty table gives an empty result.
    """
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x != 0)")
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>")).withColumn(
        "key", F.when(usable, F.struct(F.xxhash64("embedding").alias("a"),
                                       F.xxhash64(F.lit(1), "embedding").alias("b"))))
    with LineageCutter(embeddings.sparkSession, "embeddings") as cut:
        distinct = cut(_distinct(vectors), keep=True)
        plan = calibrate(distinct.count(), min_cosine, recall)

        def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            sort, _, _, low, high = key
            return _links(rows, sort, low != high, plan, min_cosine)

        found = cut(_tasks(distinct, plan)
                    .groupBy("sort", "cell", "dimension", "low", "high")
                    .applyInPandas(linked, "id long, links long, least long"), keep=True)
        groups = connected_components(found.select(F.col("id").alias("src"),
                                                   F.col("least").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.select("key", "id", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
