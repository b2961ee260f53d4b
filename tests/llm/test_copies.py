"""Copies, near copies and repeated passages against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from launchmart.llm.exact_dedup import drop_copies, find_copies
from launchmart.llm.near_dedup import drop_near_copies, find_near_copies
from launchmart.llm.repeated_passages import LENGTH, find_repeats

SCHEMA = "doc_id long, text string, source string, keep_id string, kept string, size int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, repetition, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéö") for _ in range(rng.randint(2, 9)))
    base = [[word() for _ in range(rng.randint(30, 120))] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for edits in (1, 2, 6):
            near = list(b)
            for _ in range(edits):
                near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
    texts += [texts[0].replace(" ", " \n\t"), texts[0].upper(), texts[1][:260] + " " + texts[2], " ".join(["la"] * 400), "x" * 450]
    texts += [None, "", "  \n", "one two", "ONE  two", "one two three four five", "one two three four five", "\x1c \x1c"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "s", "clash", None, 1) for i, t in zip(ids, texts)] + [(None, "no id", None, None, None, None)]


def test_exact_copies(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    norm = {r[0]: re.sub(r"[\x20\x09-\x0d]+", " ", r[1] or "") for r in rows}
    found = {r.doc_id: r for r in find_copies(docs).collect()}
    assert set(found) == set(norm)
    for i, text in norm.items():
        same = [k for k, t in norm.items() if t == text]
        keep = min((k for k in same if k is not None), default=None)
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(same), i == keep)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(i for i in norm if found[i].kept)


def test_near_copies(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    sets, root = {}, {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min((x for x in (root[a], root[b]) if x is not None), default=None)
                    changed = True
    found = {r.doc_id: r for r in find_near_copies(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert drop_near_copies(docs, 85).columns == docs.columns
    assert {r.doc_id for r in drop_near_copies(docs, 85).collect()} == {i for i in root if root[i] == i}


def test_large_group_of_near_copies(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1 :]) for k in range(300)]
    found = find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_near_copies_behind_a_common_template(spark):
    """Made-up forms that share two thirds of their words; each is filled in twice, with one word changed."""
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    form, texts = fresh(200), []
    for k in range(150):
        own = fresh(100)
        texts += [" ".join(form + own), " ".join(form + own[:50] + fresh(1) + own[51:])]
    found = find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_that_share_little_but_a_template(spark):
    """Made-up forms with short entries: any two are just below the similarity, and those with two more words in common just above."""
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    form, texts = fresh(230), []
    for _ in range(150):
        both = fresh(2)
        texts += [" ".join(form + both + fresh(19)), " ".join(form + both + fresh(19))]
    found = find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_passages(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(t[k : k + LENGTH] for t in texts.values() for k in range(len(t) - LENGTH + 1))
    found = {r.doc_id: r for r in find_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in texts.items():
        gone = [False] * len(text)
        for k in range(len(text) - LENGTH + 1):
            if starts[text[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(text), sum(gone), spans)
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert sum(r.n_removed for r in found.values()) > 0


def test_repeated_passages_around_a_common_line(spark):
    """Made-up texts with one line in common: alone it is too short to go, and with a neighbour that is common too it goes."""
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, before, after = fresh(150), [fresh(60) for _ in range(5)], [fresh(60) for _ in range(5)]
    texts = [fresh(90) + rng.choice([*before, fresh(60)]) + line + rng.choice([*after, fresh(60)]) + fresh(rng.choice([0, 90])) for _ in range(400)]
    starts = Counter(t[k : k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1))
    found = {r.doc_id: r.n_removed for r in find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    gone = lambda t: len({b for k in range(len(t) - LENGTH + 1) if starts[t[k : k + LENGTH]] > 1 for b in range(k, k + LENGTH)})
    assert found == {i: gone(t) for i, t in enumerate(texts)}
    assert 0 in found.values() and max(found.values()) > LENGTH


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (find_copies(empty), drop_copies(empty), find_near_copies(empty), find_repeats(empty)):
        assert result.count() == 0


def test_many_forms_of_one_template(spark):
    """Made-up forms that share a long template and differ in what is filled in; a few are near copies of one another."""
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10**7)}"
    template = [word() for _ in range(140)]
    forms = [" ".join([*template[:70], *[word() for _ in range(40)], *template[70:]]) for _ in range(3000)]
    forms += [forms[i] + f" {word()} {word()}" for i in range(0, 3000, 100)]
    found = find_near_copies(spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 3000 else (i - 3000) * 100 for i in range(len(forms))}
