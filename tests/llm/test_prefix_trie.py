"""Tree contraction and the conversation trie against direct walks over small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from launchmart.llm.prefix_trie import BLOCK, build_trie, list_digests
from launchmart.llm.tree_sums import subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, key_a string"


def test_subtree_sums(spark):
    """Two random trees, a long chain that forks at its end, and a star."""
    rng = random.Random(3)
    parent = {0: None, 1000: None, 5000: None}
    parent |= {i: rng.randrange(max(0, i - 4), i) for i in range(1, 150)} | {i: rng.randrange(1000, i) for i in range(1001, 1100)}
    parent |= {i: i - 1 for i in range(5001, 5060)} | {i: 5059 for i in range(5060, 5080)}
    rows = [(i, p, rng.randrange(-5, 9), 1) for i, p in parent.items()]
    wanted = {i: [a, b] for i, _, a, b in rows}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            wanted[parent[i]] = [x + y for x, y in zip(wanted[parent[i]], wanted[i])]
    tree = spark.createDataFrame(rows, "node long, parent long, a long, b long")
    found = subtree_sums(tree, ["a", "b"]).collect()
    assert len(found) == len(rows) and {r.node: [r.a, r.b] for r in found} == wanted
    assert subtree_sums(tree.limit(0), ["a", "b"]).count() == 0


def test_trie_of_odd_conversations(spark):
    """The chats are made up for the test: ties, repeated and null rows, a shared opening and a very long text."""
    long = "word " * 40_000
    chats = {
        1: [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", long)],
        2: [(0, "user", "hi"), (1, "assistant", "hello")],
        3: [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", long + "!")],
        4: [(None, None, None), (None, "", ""), (0, "user", "hi"), (0, "user", "hi"), (0, "user", "ha")],
        5: [(7, None, ""), (8, "", None), (9, "user", "ha")],
        6: [(0, "hi", "user")],
    }
    rows = [(c, *t, "clash", "clash", "clash") for c, turns in chats.items() for t in turns] + [(None, 0, "user", "hi", None, None, None)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, SCHEMA)
    trie = build_trie(messages, spark.createDataFrame([(2,), (9,), (None,)], "conv_id long"))

    paths = {c: tuple((r or "", t or "") for _, r, t in sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))) for c, turns in (chats | {9: []}).items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    wanted = set()
    for p, m in members.items():
        below = [q for q in members if q[: len(p)] == p]
        leaves = sum(1 for q in below if not any(len(x) == len(q) + 1 and x[:-1] == q for x in members))
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        wanted.add((m[0], len(p), members[p[:-1]][0] if p else None, len(m), sum(1 for q in below if len(q) == len(p) + 1), leaves, saved))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = trie.nodes.collect()
    assert len(nodes) == len(wanted) and {tuple(r[c] for c in columns) for r in nodes} == wanted
    depth = {r.node: (r.conv_id, r.depth) for r in nodes}
    assert {r.conv_id: depth[r.node] for r in trie.ends.collect()} == {c: (members[p][0], len(p)) for c, p in paths.items()}
    assert build_trie(messages.limit(0)).nodes.count() == 0


def test_digest_of_long_lists(spark):
    lists = {1: list(range(0, 5 * BLOCK, 3)), 2: [7], 3: [-BLOCK - 1, -3, 0, BLOCK]}
    rows = [(k, v) for k, values in lists.items() for v in values]
    found = list_digests(spark.createDataFrame(rows, "key long, value long").orderBy(F.rand(1)), "key", "value").collect()
    assert {r.key: r.sha256 for r in found} == {k: sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}
