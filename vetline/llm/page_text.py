"""The main text of web pages, chosen by gradient-boosted trees over the page's elements.

The trees judge each block element by its roles, those of its ancestors, its depth and
siblings, and the density of text and links in its subtree. Decoding then finds the most
likely consistent choice for the whole page: an element can only be kept if its parent is,
and a kept element must hold kept text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.llm.page_layouts import made_up_pages
from vetline.llm.page_tree import PageTree

#: Made-up pages that the default model learns from, and the size of the model.
TRAINING_PAGES = 1500
TREES, TREE_DEPTH = 24, 5
SEED = 11
#: Pages judged together; bounds a task's memory.
PAGES_AT_ONCE = 200
BLOCK_BREAK = "\n\n"


@dataclass(frozen=True)
class Trees:
    """A fitted ensemble as arrays [tree, node]; leaves point to themselves."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds that each row is kept."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, left, right, value in zip(
                self.feature, self.threshold, self.left, self.right, self.value):
            at = np.zeros(len(features), int)
            for _ in range(self.depth):
                low = features[rows, feature[at]] <= threshold[at]
                at = np.where(low, left[at], right[at])
            total += value[at]
        return 2 * total  # the classifier's loss is in units of half the log odds


def _arrays(model: GBTClassificationModel, depth: int) -> Trees:
    """Reads the fitted trees, so that tasks can judge elements without a second DataFrame."""
    size = 2 ** (depth + 1)
    shape = (len(model.trees), size)
    feature, left, right = (np.zeros(shape, int) for _ in range(3))
    threshold, value = np.zeros(shape), np.zeros(shape)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting, used = [(tree._call_java("rootNode"), 0)], 1
        while waiting:
            node, at = waiting.pop()
            value[t, at] = weight * node.prediction()
            left[t, at] = right[t, at] = at
            if node.subtreeDepth():
                feature[t, at] = node.split().featureIndex()
                threshold[t, at] = node.split().threshold()
                left[t, at], right[t, at] = used, used + 1
                waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                used += 2
    return Trees(feature, threshold, left, right, value, depth)


def kept_nodes(tree: PageTree, main_text: str) -> np.ndarray:
    """Which elements hold some of the main text, whose blocks are separated by empty lines."""
    wanted = set(main_text.split(BLOCK_BREAK))
    kept = np.zeros(len(tree.nodes), bool)
    kept[[node for node, text in tree.blocks if text in wanted]] = True
    for i in range(len(kept) - 1, 0, -1):
        kept[tree.nodes[i].parent] |= kept[i]
    return kept


def train(spark: SparkSession, pages: Iterable[tuple[str, str]], trees: int = TREES,
          depth: int = TREE_DEPTH, seed: int = SEED) -> Trees:
    """Fits the ensemble to labelled pages, given as (html, main text)."""
    rows = []
    for html, main_text in pages:
        tree = PageTree(html)
        rows += zip(tree.features()[1:].tolist(), kept_nodes(tree, main_text)[1:].tolist())
    data = spark.createDataFrame(pd.DataFrame(rows, columns=["values", "kept"])).select(
        array_to_vector("values").alias("features"), F.col("kept").cast("double").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        data.coalesce(2))
    return _arrays(model, depth)


@lru_cache(maxsize=1)
def default_model() -> Trees:
    """The ensemble fitted to made-up pages; once per process, since it never changes."""
    return train(SparkSession.active(), made_up_pages(TRAINING_PAGES, SEED))


def decode(tree: PageTree, log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of kept elements in which every kept element's parent is kept
    and every kept element has text of its own or a kept child."""
    nodes = tree.nodes
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    keep[0] = drop[0] = 0.0  # the root stands for the page
    dropped = drop.copy()
    for i in range(len(nodes) - 1, 0, -1):
        dropped[nodes[i].parent] += dropped[i]
    best, loss = keep.copy(), np.full(len(nodes), np.inf)
    forced = np.full(len(nodes), -1)  # the child kept if no child is worth keeping
    some = np.array([bool(n.blocks) for n in nodes])
    chosen = np.zeros(len(nodes), bool)
    for i in range(len(nodes) - 1, -1, -1):
        if i and not some[i]:
            best[i] -= loss[i]  # an element without any text gets minus infinity
        elif not i:
            break
        chosen[i] = best[i] > dropped[i]
        parent = nodes[i].parent
        best[parent] += max(best[i], dropped[i])
        some[parent] |= chosen[i]
        if dropped[i] - best[i] < loss[parent]:
            loss[parent], forced[parent] = dropped[i] - best[i], i
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        parent = nodes[i].parent
        kept[i] = kept[parent] and (chosen[i] or (not some[parent] and forced[parent] == i))
    return kept


def main_texts(pages: list[str], model: Trees) -> list[str]:
    """The main text of each page: its kept blocks in page order."""
    trees = [PageTree(html) for html in pages]
    odds = model.log_odds(np.concatenate([t.features() for t in trees])) if trees else []
    texts, at = [], 0
    for tree in trees:
        kept = decode(tree, odds[at:at + len(tree.nodes)])
        at += len(tree.nodes)
        texts.append(BLOCK_BREAK.join(text for node, text in tree.blocks if kept[node]))
    return texts


def extract_text(pages: DataFrame, model: Trees | None = None) -> DataFrame:
    """(page_id, url, text), one row per page.

    White space inside a block becomes one space and blocks are separated by an empty line.
    Null and empty pages, and those without main text, have an empty text. `model` is the
    default one unless given. An empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), PAGES_AT_ONCE):
                part = rows.iloc[at:at + PAGES_AT_ONCE]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"],
                                    "text": main_texts(part["html"].tolist(), shared.value)})

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        extracted, "page_id long, url string, text string")
