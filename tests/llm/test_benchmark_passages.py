"""Winnowing and target sampling against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from launchmart.llm.decontamination import SPAN, find_passages
from launchmart.llm.target_sampling import BUCKETS, REACH, draw_like, feature_crcs, long_crc

DOCS = "doc_id long, text string, item_id string, n_words string, a int, rank int"
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


@pytest.fixture(scope="module")
def tables():
    """Made-up items and documents that quote them whole, in part, changed by a word, or repeatedly."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcé9") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    common = text(14)
    items = [(i, text(rng.randint(10, 40))) for i in range(12)] + [(20, common + " " + text(5)), (21, common), (22, vocabulary[3]), (23, text(7)), (24, text(4)), (25, "..."), (26, None), (21, common), (None, text(12))]
    docs = []
    for i in range(120):
        quoted = words(rng.choice(items)[1])
        a = rng.randrange(len(quoted)) if quoted else 0
        part = b" ".join(quoted[a : a + rng.choice([9, 10, 11, 30])]).decode()
        docs.append(rng.choice([text(30), common, ""]) + rng.choice([", ", "\n", " -- "]) + part.upper() + "; " + text(rng.randint(0, 9)))
    docs += [None, "", " .. ", common * 50, items[3][1], "z" * 5000 + " " + common + " " + "é" * 3000]
    rows = [(i, t, "clash", "clash", 1, 2) for i, t in enumerate(docs)] + [(3, docs[3], None, None, None, None), (3, docs[4], None, None, None, None), (None, docs[5], None, None, None, None)]
    return rows, items


def test_passages(spark, tables):
    rows, items = tables
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - SPAN + 1, 1 if w else 0)):
            windows.setdefault(tuple(w[k : k + SPAN]), set()).add(item)
    wanted = Counter()
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of - {None}
        wanted[doc_id, len(w), len(hit), tuple(sorted(map(str, found)))] += 1
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    result = find_passages(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result) == wanted
    assert sum(r.n_hit for r in find_passages(docs, benchmark.limit(0)).collect()) == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_crc_of_words_and_pairs():
    rng = np.random.default_rng(1)
    sizes = [1, 2, 3, 4, 5, 9, REACH - 3, REACH, REACH + 1, 3 * REACH + 2, 1, 2 * REACH, 6]
    found = [rng.integers(0, 256, n, dtype=np.uint8) for n in sizes]
    end = np.cumsum(np.array(sizes) + 2)
    data = np.concatenate([np.r_[w, [0, 0]] for w in found]).astype(np.uint8)
    alone, pairs = feature_crcs(data, np.zeros(len(sizes), dtype=np.int64), end - np.array(sizes) - 2, end - 2)
    assert alone.tolist() == [zlib.crc32(w) for w in found]
    assert pairs[:-1].tolist() == [zlib.crc32(a.tobytes() + b" " + b.tobytes()) for a, b in zip(found, found[1:])]
    assert long_crc(found[9]) == zlib.crc32(found[9])


def test_draw(spark, tables):
    rows, items = tables
    features = lambda text: (w := words(text)) + [a + b" " + b for a, b in zip(w, w[1:])]
    buckets = lambda texts: Counter(zlib.crc32(f) % BUCKETS for t in texts for f in features(t))
    source, target = buckets(r[1] for r in rows), buckets(t for _, t in items)
    s, t = source.total() + BUCKETS, target.total() + BUCKETS
    wanted, able = [], []
    for doc_id, text, *_ in rows:
        found = [zlib.crc32(f) % BUCKETS for f in features(text)]
        gain = [math.floor(1000 * math.log((target[b] + 1) * s / ((source[b] + 1) * t))) for b in found]
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        row = (doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        wanted.append(row)
        if len(words(text)) >= 20:
            able.append(row)
    drawn = sorted(able, key=lambda r: (-r[3], r[0] is None, r[0]))[: 25 * len(able) // 100]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    result = draw_like(docs, benchmark).collect()
    assert Counter(tuple(r)[:4] for r in result) == Counter(wanted)
    assert [tuple(r)[:4] for r in sorted((r for r in result if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert draw_like(docs.limit(0), benchmark).count() == 0 and draw_like(docs, benchmark.limit(0)).count() == len(rows)
