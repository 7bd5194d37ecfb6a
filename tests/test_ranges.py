"""Running values over ranges against plain loops, with one key that fills most ranges."""

from __future__ import annotations

import random

from vetline.operators.ranges import numbered, with_earlier_max, with_next


def test_running_values_of_a_hot_key_and_a_null_key(spark):
    random.seed(2)
    keys = ["hot"] * 300 + ["b"] * 3 + ["c"] + [None] * 40 + ["z"] * 2
    rows = [(k, i, random.randrange(1000)) for i, k in enumerate(keys)]
    shuffled = random.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "k string, i int, v int").repartition(4)
    want = {}
    for key in set(keys):
        own = [r for r in rows if r[0] == key]
        for n, (_, i, _) in enumerate(own):
            earlier = [v for _, _, v in own[:n]]
            want[i] = (max(earlier, default=None), n + 1, own[n + 1][2] if n + 1 < len(own) else None)
    greatest = {r.i: r.x for r in with_earlier_max(table, "k", ["i"], "v", "x", 7).collect()}
    number = {r.i: r.x for r in numbered(table, "k", ["i"], "x", 7).collect()}
    following = {r.i: r.x for r in with_next(table, "k", ["i"], "v", "x", 7).collect()}
    assert {i: (greatest[i], number[i], following[i]) for i in greatest} == want
