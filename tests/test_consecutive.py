"""Previous row within a key across range partitions, against a plain sort."""

from __future__ import annotations

import random

from vetline.operators.consecutive import with_previous


def test_previous_row_with_a_hot_key_split_over_partitions(spark):
    rng = random.Random(3)
    # A hot key holding most rows, a few small keys and NULL order values.
    rows = [("hot", rng.randrange(1000), f"s{rng.randrange(4)}") for _ in range(600)]
    rows += [(f"k{i % 7}", rng.randrange(50), f"s{rng.randrange(3)}") for i in range(80)]
    rows += [("hot", None, "s9"), ("k1", None, None)]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    got = with_previous(df, "key", ["t", "v"], ["v"], partitions=8).collect()

    def sort_key(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0,
                r[2] is not None, r[2] or "")

    want = []
    for key in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == key), key=sort_key)
        want += [(key, r[1], r[2], None if i == 0 else seq[i - 1][2])
                 for i, r in enumerate(seq)]
    got_rows = sorted(((r.key, r.t, r.v, None if r.previous is None else r.previous.v)
                       for r in got), key=repr)
    assert got_rows == sorted(want, key=repr)
