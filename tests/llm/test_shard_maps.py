"""A stored slot map is edited when the documents change."""

from __future__ import annotations

import random

from vetline.llm.sharding import assign_shards


def loads(rows):
    found = {}
    for r in rows:
        found[r.shard] = found.get(r.shard, 0) + r.size
    return found


def test_a_second_run_edits_the_stored_map(corpus, scratch_dir):
    random.seed(5)
    texts = ["x" * random.randrange(200) for _ in range(3000)]
    first = assign_shards(corpus(texts), scratch_dir, slots=256, shards=4).collect()
    grown = texts + ["y" * random.randrange(200) for _ in range(300)]
    second = assign_shards(corpus(grown), scratch_dir, slots=256, shards=4).collect()
    assert max(loads(second).values()) <= 1.05 * min(loads(second).values())
    before = {r.virtual_slot: r.shard for r in first}
    moved = {r.virtual_slot for r in second if before[r.virtual_slot] != r.shard}
    assert len(moved) < 256 / 4
    assert sorted(r.slot for r in second if r.shard == 0) == list(range(sum(r.shard == 0 for r in second)))
    wider = assign_shards(corpus(grown), scratch_dir, slots=256, shards=5).collect()
    assert set(loads(wider)) == set(range(5))
