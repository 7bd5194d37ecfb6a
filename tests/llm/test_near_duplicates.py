"""SimHash and embedding near duplicates against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from vetline.llm.embedding_dups import Plan, _links, near_embeddings
from vetline.llm.simhash import hamming_links, near_duplicates, simhash
from vetline.operators.components import connected_components


def components(count, linked):
    """Smallest member of each item's group, by plain search."""
    label = list(range(count))
    for i in range(count):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def plain_simhash(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "É x É x É x É",
                                  "w1 w2 w3 w4 w5 w6 w7 " * 50])
def test_fingerprint_matches_its_definition(text):
    assert simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("subtrie_rows", [2000, 20])
def test_links_connect_exactly_the_near_fingerprints(spark, subtrie_rows):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:40]:  # chains and dense families around some of them
        for _ in range(9):
            near = start
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << bit
            prints.add(near)
    values = sorted(prints)
    frame = spark.createDataFrame(
        [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "id long, simhash long")
    found = {r.node: r.component
             for r in connected_components(hamming_links(frame, 4, subtrie_rows)).collect()}
    want = components(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 4)
    assert [found.get(i, i) for i in range(len(values))] == want


def test_near_duplicate_documents(corpus):
    long = " ".join(f"word{i}" for i in range(400))
    texts = [None, "alpha beta gamma delta", long, long + " more", "", "other words here now",
             long.upper(), long]
    found = {r.doc_id: r.component_id for r in near_duplicates(corpus(texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 2, 4: 0, 5: 5, 6: 2, 7: 2}
    assert near_duplicates(corpus([])).count() == 0


def test_near_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[:60] + 0.1 * rng.standard_normal((60, 16)),
                              centres[:10], centres[:10] * 3])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = sorted(near_embeddings(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, id int")).collect())
    assert [r.n_links for r in found] == [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    want = components(len(vectors), lambda i, j: near[i, j])
    assert [r.component_id for r in found] == [*want, *range(len(vectors), len(rows))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("sorts", [100, 128, 300])
def test_closest_vectors_are_linked_by_any_number_of_sorts(sorts):
    vector = np.random.default_rng(2).standard_normal(16)
    rows = pd.DataFrame({"id": [4, 9], "copies": 1, "side": False,
                         "embedding": [vector, vector + 1e-9]})
    found = _links(rows, 0, False, Plan(sorts, 0, 1.0, 2), 0.9)
    assert found.to_dict("list") == {"id": [4, 9], "links": [1, 1], "least": [4, 4]}


def test_near_embeddings_of_an_empty_table(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
