"""Packing, mixing, neighbour search and the pipeline, by their promises and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from launchmart.llm import mixing, neighbours
from launchmart.llm.mixing import deal_blocks, mix_sources, mixed_documents, targets
from launchmart.llm.neighbours import nearest_vectors
from launchmart.llm.packing import CAPACITY, TOKENIZER, pack_documents, plan_sequences

SCHEMA = "doc_id long, text string, source string, size int"


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    for counts in (rng.integers(0, 400, CAPACITY), np.eye(1, CAPACITY, 1500, dtype=int)[0] * 7, np.zeros(CAPACITY, dtype=int)):
        used, sequences = np.zeros(CAPACITY, dtype=int), 0
        for found, times in plan_sequences(counts, rounds=60):
            assert times > 0 and sum(n * k for n, k in found.items()) <= CAPACITY
            sequences += times
            for n, k in found.items():
                used[n - 1] += k * times
        assert (used == counts).all()


def test_plan_nearly_fills_its_sequences():
    """Lengths as documents have them: many short, few long."""
    lengths = np.random.default_rng(2).lognormal(5.5, 1.2, 60_000).astype(int) % CAPACITY
    counts = np.bincount(lengths, minlength=CAPACITY)
    least = (np.arange(1, CAPACITY + 1) * counts).sum() / CAPACITY
    assert sum(t for _, t in plan_sequences(counts)) <= 1.002 * least + 1


def test_packed_pieces_are_the_documents(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    texts = [None, "", "One two.", "One two.", "über  x²\n\ny\t'tis don't", " <|endoftext|> ", "word " * 5000, "z" * 9000, "\0a \x1cb"]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(texts):
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        mine = [r for r in rows if r.doc_id == i]
        for k, r in enumerate(mine):
            assert (r.piece, r.start) == (k, start) and (k == 0 or r.length == CAPACITY)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[start : start + r.length], dtype="<u4").tobytes())
            start += r.length
        assert start == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        ends = np.cumsum([n for _, n in inside])
        assert [o for o, _ in inside] == [0, *ends[:-1]] and ends[-1] <= CAPACITY
    assert pack_documents(docs.limit(0)).count() == 0


def test_targets_respect_weights_and_limits():
    found = targets([100, 100, 1000], [5, 2, 1], 1.5, 2)
    assert found.tolist() == [200, 200, 1400]
    assert targets([], [], 1.5, 2).tolist() == []


def test_blocks_are_dealt_out_whole():
    dealt = deal_blocks([100, 7, 0], 6, seed=1)
    assert dealt.sum(axis=1).tolist() == [100, 7, 0] and (dealt.sum(axis=0) <= 18).all()


def test_mix_hits_its_targets(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None][i % 4], 1) for i in range(400)] + [(400, None, "d", 1), (401, "", "d", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mix_sources(docs, block_words=50, shards=4)
    taken = plan.withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda t, d: t + d["words"]))
    assert taken.count() == len(rows) and taken.where("taken > 2 * size").isEmpty()
    for r in taken.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 1
    mixed = mixed_documents(docs, block_words=50, shards=4)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0))))).first()[0]
    assert words == taken.agg(F.sum("taken")).first()[0]
    assert sorted(map(str, plan.collect())) == sorted(map(str, mix_sources(docs, block_words=50, shards=4).collect()))
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards_hold_the_mix(spark, sf001, monkeypatch):
    """The shards together are the mix, and each has its share of every source."""
    monkeypatch.setattr(mixing, "LEAST_SHARDS", 4)
    monkeypatch.setattr(mixing, "WORDS_PER_SHARD", 100_000)
    plan = mixing.mix_sources(spark.read.parquet(f"{sf001}/documents.parquet"), block_words=500)
    sources = {r.source: r for r in plan.groupBy("source").agg(F.first("target").alias("target")).collect()}
    dealt = plan.select("source", F.explode("draws").alias("d")).groupBy("source", "d.shard").agg(F.sum("d.words").alias("words")).collect()
    total = sum(r.target for r in sources.values())
    shards = -(-round(total) // 100_000)
    assert shards > 4 and {r.shard for r in dealt} == set(range(shards))
    for name, source in sources.items():
        mine = [r.words for r in dealt if r.source == name]
        assert abs(sum(mine) - source.target) <= 1
        if source.target > 0.2 * total:
            assert len(mine) == shards and max(mine) < 2 * source.target / shards
    assert "draws" in mixing.source_mix(spark, sf001).columns


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[200:300] = points[200]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [1.0] * 7 + [None]), (1004, [float("nan")] * 8), (1005, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 20))
    right = 0
    for q, near in found.items():
        apart = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(600), apart)) if i != q][:10]
        assert all(np.isclose(apart[i], s, rtol=1e-12) for i, s in near.values())
        right += len(set(order) & {i for i, _ in near.values()})
    assert right >= 0.95 * 10 * len(found)
    few = nearest_vectors(vectors.where("vec_id < 4"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.rank for r in few] == [1, 2, 3]
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_close_vectors_are_told_apart(spark, monkeypatch):
    """Most vectors differ by about 0.00001, and their leaves are over the limit and must be halved."""
    monkeypatch.setattr(neighbours, "LEAF", 100)
    monkeypatch.setattr(neighbours, "SAMPLE", 16)
    rng = np.random.default_rng(4)
    points = np.concatenate([1 + 1e-5 * rng.normal(size=(700, 16)), rng.normal(size=(100, 16))]).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], "vec_id long, embedding array<float>, node string")
    leaves = neighbours.small_leaves(spark.createDataFrame([(i, bytearray(p.tobytes()), 0) for i, p in enumerate(points)], "node long, point binary, leaf long"), "<f4", 1)
    assert leaves.count() == len(points) and leaves.groupBy("leaf").count().where("count > 100").isEmpty()
    right = asked = 0
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect():
        apart = ((points.astype(float) - points[r.query_id].astype(float)) ** 2).sum(axis=1)
        apart[r.query_id] = np.inf
        right, asked = right + len(set(np.argsort(apart)[:10]) & set(r.near)), asked + 10
    assert asked == 400 and right >= 0.9 * asked


def test_work_grows_with_the_vectors(spark, monkeypatch):
    """Five times the vectors store about five times the rows, although they fill many more leaves."""
    monkeypatch.setattr(neighbours, "LEAF", 300)
    store, rows = neighbours.stored, []

    def counted(df, purpose):
        kept = store(df, purpose)
        rows[-1] += kept.count()
        return kept

    monkeypatch.setattr(neighbours, "stored", counted)
    points = np.random.default_rng(6).normal(size=(5000, 32)).astype(np.float32)
    for n in (1000, 5000):
        rows.append(0)
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points[:n])], "vec_id long, embedding array<float>")
        assert nearest_vectors(vectors, F.col("vec_id") % 100 == 0).count() == n // 10
    assert rows[1] <= 1.2 * 5 * rows[0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pipeline_packs_what_it_keeps(spark, request, folder):
    import corpus_pipeline

    root = request.getfixturevalue(folder)
    packed = corpus_pipeline.run(spark, root)
    kept = packed.select("doc_id").distinct().count()
    assert 0.7 * spark.read.parquet(f"{root}/documents.parquet").count() < kept
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.where(f"n > {CAPACITY}").isEmpty()
