"""Classifiers by held-out accuracy; licence notices and tool calls on made-up rows."""

from __future__ import annotations

import json

import numpy as np
import pytest

from launchmart.llm.labels import fold
from launchmart.llm.licence_texts import PARAGRAPHS
from launchmart.llm.license_scan import scan_notices
from launchmart.llm.quality import quality_scores, score_quality
from launchmart.llm.tool_calls import link_calls
from launchmart.llm.toxicity import Examples, score_toxicity, toxicity_scores

ODD = [(1, None), (2, ""), (3, " \n"), (4, "x" * 200_000), (None, "no id"), (1, None)]


@pytest.mark.parametrize(("query", "label", "least"), [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, query, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(f"{label} is not null")
    rows = query(spark, sf001).where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least
    mean = lambda value: sum(r.score for r in rows if r[label] == value) / sum(r[label] == value for r in rows)
    assert mean(1) > mean(0) + 0.3


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_odd_documents_get_scores(spark, score):
    docs = spark.createDataFrame([(*r, 0.5) for r in ODD], "doc_id long, text string, score double")
    # Made-up labelled documents.
    sample = spark.createDataFrame([(i, "good day" if i % 2 else "bad night", i % 2) for i in range(40)], "doc_id long, text string, label int")
    for examples in (sample, sample.where("label = 1"), sample.limit(0)):
        found = score(docs, examples).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), sample).count() == 0


def test_weaker_toxic_words_count_beside_many_strong_ones(spark):
    """Made-up labelled documents: 300 words mark clean ones strongly, and each toxic word is in a tenth of the toxic ones."""
    strong = " ".join(f"good{k}" for k in range(300))
    texts = [(f"{strong} a{i}", 0) for i in range(200)] + [(f"plain{i}", 0) for i in range(300)] + [(f"bad{i % 10} b{i}", 1) for i in range(200)]
    sample = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame([(1, "so bad3"), (2, "so plain")], "doc_id long, text string"), sample).collect()}
    assert found[1].score > 0.5 and found[1].evidence
    assert found[2].score < 0.5


def test_folds_are_fixed(spark):
    import zlib

    rows = spark.range(50).select("id", fold("id", 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in rows)


def test_notices(spark):
    texts = [
        (1, "Prose before.\nReleased under the MIT license\nand after."),
        (2, "Licensed under the Apache License, version 2.0!"),
        (3, "The licence of the poet is not a licence to print."),
        (4, "This program is free software: you can redistribute it\nand/or modify it under the terms of the GNU General Public License as published by the\nFree Software Foundation, either version 3 of the License, or (at your option) any later version.\n\nMore."),
        *ODD,
    ]
    found = {(r.doc_id, r.license) for r in scan_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0"), (4, "GPL-3.0")}
    assert scan_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_in_files_and_longer_lines(spark):
    """The texts around the notices, and the names in them, are made up for the test."""
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    commented = "#!/bin/sh\n#\n# " + gpl.replace("the ", "the\n# ")
    mit = "MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + PARAGRAPHS["MIT"][0].replace(", ", ",\n")
    texts = [
        (1, commented, "a"),
        (2, mit, "b"),
        (3, "Copyright 2020 Jane Doe, the tool is released under the MIT license since May and was not before", "c"),
        (4, gpl.replace("General", "Affero General").replace("version 2", "version 3"), "d"),
        (5, "word " * 200_000 + "Licensed under the Apache License, Version 2.0. Released under the MIT License.", "e"),
        (6, "Licensed under the Apache License, Version 1.1", "f"),
        (7, PARAGRAPHS["BSD-2-Clause"][0], "g"),
        (7, PARAGRAPHS["BSD-3-Clause"][0], "h"),
        (7, PARAGRAPHS["BSD-3-Clause"][0], "h"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license) for r in scan_notices(docs).collect())
    assert found == [(1, "GPL-2.0"), (2, "MIT"), (3, "MIT"), (4, "AGPL-3.0"), (5, "Apache-2.0"), (5, "MIT"), (7, "BSD-2-Clause"), (7, "BSD-3-Clause")]


def test_notices_against_every_window(spark):
    """A made-up notice with words replaced at random, against all windows of its length."""
    rng = np.random.default_rng(3)
    notice = [f"n{i}" for i in range(20)] + ["of", "the", "n3", "n4"]
    pairs = lambda words: set(zip(words, words[1:]))
    texts, expected = [], {}
    for i in range(300):
        changed = [w if rng.random() > 0.12 else "x" for w in notice]
        words = [f"a{k}" for k in range(rng.integers(0, 9))] + changed + [f"b{k}" for k in range(rng.integers(0, 9))]
        texts.append((i, " ".join(words)))
        sets = [pairs(words[k : k + len(notice)]) for k in range(len(words) - len(notice) + 1)]
        best = max(2 * len(s & pairs(notice)) / (len(s) + len(pairs(notice))) for s in sets)
        if best >= 0.8:
            expected[i] = best
    found = {r.doc_id: r.dice for r in scan_notices(spark.createDataFrame(texts, "doc_id long, text string"), notices={"N": [" ".join(notice)]}).collect()}
    assert 50 < len(expected) < 250 and found == pytest.approx(expected)


def test_tool_calls(spark):
    """The chat is made up for the test."""
    schemas = {"add": {"properties": {"a": "integer", "b": "number"}, "required": ["a"]}}
    ask = lambda *calls: json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})
    tell = lambda i, c: json.dumps({"tool_call_id": i, "content": c})
    rows = [
        (1, 0, "user", "Add these."),
        (1, 1, "assistant", ask(("x", "add", {"b": 2.5, "a": 1}), ("y", "add", {"a": "$x"}), ("z", "add", {"a": "one"}), ("q", "sub", {}))),
        (1, 2, "tool", tell("x", "3.5")),
        (1, 3, "tool", tell("y", "7")),
        (1, 4, "tool", tell("y", "later")),
        (1, 5, "assistant", ask(("x", "add", {"a": 2}), ("w", "add", {"a": 2}), ("c", "add", {"a": "$d"}), ("d", "add", {"a": "$c"}), (None, "add", {}))),
        (2, 0, "assistant", None),
        (2, 1, "assistant", "not JSON"),
        (None, None, None, None),
    ]
    found = {(r.turn, r.place): r for r in link_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schemas).collect()}
    status = {k: (r.status, r.level) for k, r in found.items()}
    assert status[1, 0] == ("linked", 0) and status[1, 1] == ("linked", 1)
    assert [status[k][0] for k in ((1, 2), (1, 3), (5, 0), (5, 1), (5, 2), (5, 3), (5, 4))] == ["invalid arguments", "unknown tool", "repeated id", "no result", "unordered", "unordered", "invalid arguments"]
    assert found[1, 0].record == '{"arguments":{"a":1,"b":2.5},"id":"x","name":"add","result":"3.5"}'
    assert json.loads(found[1, 1].record)["result"] == "7"


def test_order_of_tool_calls(spark):
    """Made-up calls that refer to earlier, later and neighbouring ones, or only look as if they did."""
    schemas = {"say": {"properties": {"text": "string", "n": "integer"}, "required": []}}
    ask = lambda **calls: json.dumps({"tool_calls": [{"id": i, "name": "say", "arguments": a} for i, a in calls.items()]})
    long = "$" + "word " * 50_000
    calls = {
        0: {"a": {"text": "$5 million"}, "b": {"text": "$c"}, "c": {"text": "$a", "n": "$d"}, "d": {"n": "$nobody"}, "e": {"text": long}},
        2: {"f": {"text": "$a", "n": "$b"}, "g": {"text": "$f"}, "h": {"text": "$i"}, "i": {"text": "$h"}, "j": {"text": "$h"}, "k": {"text": "$l"}},
        4: {"l": {"text": "$g"}},
    }
    rows = [(1, t, "assistant", ask(**of), "clash", "clash", "clash") for t, of in calls.items()] + [(1, t + 1, "tool", json.dumps({"tool_call_id": i, "content": "done"}), None, None, None) for t, of in calls.items() for i in of]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, level string, place string, needs string")
    found = {r.call_id: r for r in link_calls(messages.union(messages.where("role = 'tool'")), schemas).collect()}
    assert {i: r.level for i, r in found.items()} == {"a": 0, "b": 2, "c": 1, "d": 0, "e": 0, "f": 0, "g": 1, "h": None, "i": None, "j": None, "k": None, "l": 0}
    assert {i for i, r in found.items() if r.status == "linked"} == set("abcefgl") and found["d"].faults == ["n is not of type integer"]
    assert json.loads(found["e"].record)["arguments"]["text"] == long
    assert link_calls(messages.limit(0), schemas).count() == 0


def test_a_result_that_never_came_is_no_input(spark):
    """Made-up calls: b has no result, and that of d comes after the message that uses it."""
    schemas = {"say": {"properties": {"text": "string"}, "required": []}}
    ask = lambda i, text: json.dumps({"tool_calls": [{"id": i, "name": "say", "arguments": {"text": text}}]})
    rows = [(0, "assistant", ask("a", "hello")), (2, "assistant", ask("b", "$a")), (4, "assistant", ask("c", "$b")), (6, "assistant", ask("d", "$c")), (7, "assistant", ask("e", "$d"))]
    rows += [(t, "tool", json.dumps({"tool_call_id": i, "content": "done"})) for t, i in ((1, "a"), (5, "c"), (8, "d"), (9, "e"))]
    found = link_calls(spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn long, role string, text string"), schemas)
    assert {r.call_id: r.status for r in found.collect()} == {"a": "linked", "b": "no result", "c": "no input", "d": "linked", "e": "no input"}


def test_nearest_examples_equal_brute_force():
    """Random sparse vectors in many blocks, with repeated ones for ties."""
    rng = np.random.default_rng(5)
    n, terms, k = 900, 80, 7
    counts = (rng.random((n, terms)) < 0.08) * rng.integers(1, 4, (n, terms))
    counts[300:340] = counts[0]
    row, term = np.nonzero(counts)
    idf = rng.random(terms) + 0.5
    examples = Examples(list(range(n)), np.zeros(n), row, term, counts[row, term], idf)
    unit = lambda c: (w := np.where(c > 0, 1 + np.log(np.maximum(c, 1)), 0) * idf) / np.maximum(np.linalg.norm(w, axis=-1, keepdims=True), 1e-300)
    for query in [counts[0], counts[5], *(rng.random((60, terms)) < rng.choice([0.02, 0.1, 0.9], (60, 1))).astype(int)]:
        if query.any():
            asked = np.flatnonzero(query)
            found, cosine = examples.nearest(asked, query[asked], k)
            every = unit(counts) @ unit(query)
            best = np.sort(every[every > 0])[::-1][:k]
            assert np.allclose(cosine, best) and np.allclose(every[examples.ids[found].astype(int)], cosine)
