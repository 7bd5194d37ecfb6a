"""Vector codes against a plain version that evaluates every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vetline.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, components string, entry int"


def plain_codes(rows, entries, rounds, scale=1024):
    rows = sorted((i, [math.floor(scale * float(np.float32(x))) for x in v], label)
                  for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v, _ in rows] for p in range(4)]
    books = [part[:entries] for part in parts]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
                 for x in part] for part, book in zip(parts, books)]

    for _ in range(rounds):
        for part, book, found in zip(parts, books, assign()):
            for k in range(len(book)):
                chosen = [x for x, (_, to) in zip(part, found) if to == k]
                if chosen:
                    book[k] = [sum(c) // len(chosen) for c in zip(*chosen)]
    found = assign()
    errors = [sum(part[i][0] for part in found) for i in range(len(rows))]
    labels = [label for _, _, label in rows]
    digest = hashlib.sha256(",".join(
        str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {r[0]: ("".join(f"{part[i][1]:02x}" for part in found), errors[i],
                   sum(e for e, other in zip(errors, labels) if other == r[2]), digest)
            for i, r in enumerate(rows)}


def codes(spark, rows, entries=256, rounds=4):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256)
            for r in vector_codes(table, entries=entries, rounds=rounds).collect()}


@pytest.mark.parametrize("entries", [1, 7, 30, 256])
def test_codes_equal_a_full_search(spark, entries):
    random = np.random.default_rng(entries)
    vectors = random.normal(0, 0.3, (120, 8)).round(2)  # coarse values, so that distances tie
    rows = [(1000 - i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows += [(2000 + i, rows[i][1], 1) for i in range(10)]
    assert codes(spark, rows, entries) == plain_codes(rows, entries, 4)


def test_unusable_vectors_are_left_out(spark):
    good = [(i, [i / 10, 0.0, -1.5, 2.0], 0) for i in range(5)]
    odd = [(10, None, 0), (11, [], 0), (12, [None, 0.0, 0.0, 0.0], 0),
           (13, [math.nan, 0.0, 0.0, 0.0], 0), (14, [math.inf, 0.0, 0.0, 0.0], 0)]
    assert codes(spark, good + odd) == plain_codes(good, 256, 4)
    assert codes(spark, odd) == {}
    assert codes(spark, []) == {}


def test_other_lengths_and_huge_components(spark):
    rows = [(0, [0.5, 1.0, 0.0, 0.0, 2.0], None), (1, [0.5], 1), (2, [3e38, -3e38, 0.0, 0.0, 0.0], 1)]
    assert {i: c[:2] for i, c in codes(spark, rows).items()} == {0: ("00000000", 0), 2: ("01000100", 0)}
