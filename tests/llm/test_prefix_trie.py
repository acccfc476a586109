"""The trie of shared conversation beginnings against brute force, and ranking of a long list."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwatch.llm.list_ranking import positions
from shelfwatch.llm.prefix_trie import shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int, a double"


def trie(talks):
    """Each node's values by (smallest conversation, depth), from lists of (role, text)."""
    members, below, out = defaultdict(list), defaultdict(list), {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        ids, children = members[path], [out[p] for p in below[path]]
        saved = (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(path))
        out[path] = (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), sum(c[5] for c in children) or 1,
                     saved + sum(c[6] for c in children), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: few different turns, so that many begin alike; copies, one long one, ids far apart and one without turns."""
    rng = random.Random(3)
    turns = [("user", "a"), ("user", "é" * 9), ("", ""), ("assistant", "b, c"), ("user", "")]
    out = {rng.randrange(50_000): [rng.choice(turns) for _ in range(rng.randint(1, 6))] for _ in range(150)}
    return out | {-7: [turns[0]] * 40, 70_000: [turns[0]] * 60, 70_001: [turns[0]] * 60, 80_000: []}


def test_every_node_matches_brute_force(spark, talks):
    rows = [(c, None if i == 0 else i * 500, r or None, t or None, "x", 1, 0.5) for c, said in talks.items() for i, (r, t) in enumerate(said)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "in no conversation", "x", 1, 0.5)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = shared_prefixes(turns, ids, short=100).collect()
    assert sorted([tuple(r)[:8] for r in got], key=lambda r: r[:2]) == trie(talks)
    place = {(r.conv_id, r.depth): (r.entered, r.left) for r in got}
    for r in got:
        if r.depth:
            top = next(p for (c, d), p in place.items() if (c, d) == (r.parent_conv_id, r.depth - 1))
            assert top[0] < r.entered < r.left < top[1]


def test_no_conversations_have_no_nodes(spark):
    assert shared_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_shuffled_list_is_ranked(spark):
    order = random.Random(2).sample(range(10**9), 5000)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long").repartition(7)
    got = {r.id: r.position for r in positions(links, short=50).collect()}
    assert got == {item: i for i, item in enumerate(order)}
