"""Approximate nearest neighbours by Euclidean distance, with NN-descent.

Equal vectors are one node; only the few smallest ids of a node can be among the
nearest, so a vector that many rows repeat costs as much as any other.

Build: random projection trees, whose cuts are fitted on at most SAMPLE vectors,
put nodes into leaves; smaller leaves come with more trees, so that a node meets about
as many others at any size. Leaves that still hold more than LEAF nodes, as those of
very many close vectors do, are halved along further directions until none is left.
Each leaf links its nodes to their nearest. Then, round by round, every node introduces
its neighbours and reverse neighbours to one another through Spark joins, and each
keeps the DEGREE nearest that it has met, until a round changes few links.

Search: a query starts from the nearest of at most PIVOTS sampled nodes and
repeatedly looks at the neighbours of its nearest nodes not looked at yet, until its
WIDTH nearest have all been expanded. Distances between the original vectors, in
double precision, rank what was found.

Vectors keep the precision of their column throughout, so that close ones stay apart.

Vectors that are null, zero, or hold null or non-finite components take no part, nor
do those of another length than most and rows without an id. An empty table gives an
empty result. Of rows that repeat an id and a vector one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from launchmart.llm.tables import read, stored

SAMPLE = 20_000
PIVOTS = 1024
TREES = 8
LEAF = 3000
DEGREE = 32
REVERSE = 16
MET = 6
SETTLED = 0.02
WIDTH = 256
EXPAND = 40
#: A node's neighbours, nearest first, and their distances.
LINKS = "node long, others array<long>, far array<float>"


def matrix(column: pa.Array | pd.Series, kind: str) -> np.ndarray:
    """Vectors held as bytes of ``kind``, as rows of doubles."""
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(rows), dtype=kind).reshape(len(rows), -1).astype(np.float64) if rows else np.zeros((0, 1))


def kind_of(vectors: DataFrame, vector_col: str) -> str:
    """The numpy type that holds the column's components without loss."""
    return "<f4" if vectors.select(vector_col).schema[0].dataType == ArrayType(FloatType()) else "<f8"


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """``vec_id`` and the vector's bytes, of the rows that take part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array([np.nan if x is None else x for x in v], dtype=kind) if v else None for v in batch.column(1).to_pylist()]
            good = [v is not None and np.isfinite(v).all() and v.any() for v in values]
            kept = pa.array(good, pa.bool_())
            packed = pa.array([(v + 0.0).tobytes() if g else None for v, g in zip(values, good)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), packed], ["vec_id", "vector"]).filter(kept)

    rows = vectors.where(F.col(id_col).isNotNull()).select(id_col, vector_col).mapInArrow(encode, "vec_id long, vector binary")
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.length("vector") == (usual["n"] if usual else 0))


def nearest_of(points: np.ndarray, here: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of each point's ``k`` nearest others in its group.

    ``points`` has the axes group, place and component; ``here`` says which places are taken.
    """
    taken = here[:, :, None]
    points = np.where(taken, points - points.sum(axis=1, keepdims=True, where=taken) / np.maximum(taken.sum(axis=1, keepdims=True), 1), 0)
    square = (points**2).sum(axis=2)
    apart = points @ points.swapaxes(1, 2)
    apart *= -2
    apart += square[:, :, None]
    apart += np.where(here, square, np.inf)[:, None, :]
    own = np.arange(points.shape[1])
    apart[:, own, own] = np.inf
    k = min(k, len(own) - 1)
    near = np.argpartition(apart, k - 1, axis=2)[:, :, :k] if k > 0 else np.zeros((*here.shape, 0), dtype=np.int64)
    return near, np.sqrt(np.maximum(np.take_along_axis(apart, near, axis=2), 0)).astype(np.float32)


def shortest(node: np.ndarray, other: np.ndarray, far: np.ndarray, k: int) -> pa.RecordBatch:
    """One row of LINKS per node with its ``k`` nearest others, nearest first, from links that may repeat."""
    order = np.lexsort((far, other, node))
    node, other, far = node[order], other[order], far[order]
    once = np.ones(len(node), dtype=bool)
    once[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    node, other, far = node[once], other[once], far[once]
    order = np.lexsort((other, far, node))
    node, other, far = node[order], other[order], far[order]
    nodes, starts, counts = np.unique(node, return_index=True, return_counts=True)
    kept = np.arange(len(node)) - np.repeat(starts, counts) < k
    ends = pa.array(np.concatenate([[0], np.cumsum(np.minimum(counts, k))]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(c[kept], t)) for c, t in ((other, pa.int64()), (far, pa.float32()))]
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), *lists], ["node", "others", "far"])


def keep_nearest(links: DataFrame, k: int) -> DataFrame:
    """One row per node with its ``k`` nearest others, from rows of LINKS that may repeat nodes and others."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, far = batch.column(1).flatten().flatten()
            node = np.repeat(np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths()), others.value_lengths())
            yield shortest(node, others.flatten().to_numpy(), far.flatten().to_numpy(), k)

    return links.groupBy("node").agg(F.collect_list(F.struct("others", "far")).alias("lists")).mapInArrow(merge, LINKS)


def both_ways(graph: DataFrame) -> DataFrame:
    """Each node's neighbours and the REVERSE nearest nodes that have it as theirs, as ``node`` and ``others``."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths())
            yield shortest(batch.column(1).flatten().to_numpy(), node, batch.column(2).flatten().to_numpy(), REVERSE)

    back = keep_nearest(graph.mapInArrow(turn, LINKS), REVERSE)
    return graph.union(back).groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))


def fit_trees(sample: np.ndarray, depth: int, count: int, seed: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """``count`` random projection trees that halve the sample ``depth`` times: a direction per level and the middle of each part."""
    rng, trees = np.random.default_rng(seed), []
    for _ in range(count if depth else 1):
        side, cuts = np.zeros(len(sample), dtype=np.int64), []
        for _ in range(depth):
            direction = sample[rng.integers(len(sample))] - sample[rng.integers(len(sample))]
            along = sample @ direction
            middle = np.array([np.median(along[side == s]) if (side == s).any() else 0.0 for s in range(1 << len(cuts))])
            cuts.append((direction, middle))
            side = side * 2 + (along > middle[side])
        trees.append(cuts)
    return trees


def halve(rows: DataFrame, kind: str, seed: int) -> DataFrame:
    """Cut each leaf of ``rows`` (node, point, leaf) in two, at its middle along a random direction."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), kind)
            direction = np.random.default_rng(seed).normal(size=points.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(points @ direction)], ["node", "point", "leaf", "along"])

    laid = stored(rows.select("node", "point", "leaf").mapInArrow(project, "node long, point binary, leaf long, along double"), "crowded-leaves")
    middles = laid.groupBy("leaf").agg(F.percentile_approx("along", 0.5).alias("middle"))
    level = (F.col("along") == F.col("middle")) & (F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2)) == 1)
    return laid.join(middles, "leaf").select("node", "point", F.xxhash64("leaf", F.lit(seed), (F.col("along") > F.col("middle")) | level).alias("leaf"))


def small_leaves(dealt: DataFrame, kind: str, seed: int) -> DataFrame:
    """Rows (node, point, leaf) with every leaf of more than LEAF nodes halved until none is left."""
    done = []
    while True:
        crowded = dealt.groupBy("leaf").count().where(F.col("count") > LEAF).select("leaf")
        if crowded.isEmpty():
            return reduce(DataFrame.union, done, dealt)
        done.append(dealt.join(crowded, "leaf", "left_anti").select("node", "point", "leaf"))
        seed += 1
        dealt = stored(halve(dealt.join(crowded, "leaf"), kind, seed), "leaves")


def leaf_edges(nodes: DataFrame, sample: np.ndarray, total: int, kind: str, seed: int) -> DataFrame:
    """Rows of LINKS inside the leaves of random projection trees.

    Every node meets about TREES * LEAF others at any size: smaller leaves come with more trees.
    """
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
    count = round(TREES * LEAF * 2**depth / max(total, 1)) if depth else 1
    trees = fit_trees(sample, min(depth, int(np.log2(len(sample) / 8)) if len(sample) > 8 else 0), count, seed)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, found = matrix(batch.column(1), kind), []
            for t, cuts in enumerate(trees):
                side = np.zeros(len(points), dtype=np.int64)
                for direction, middle in cuts:
                    side = side * 2 + (points @ direction > middle[side])
                found.append(side * len(trees) + t)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(np.array(found).T), pa.list_(pa.int64()))], ["node", "point", "leaves"])

    def link(leaf: pa.Table) -> pa.Table:
        ids, points = leaf["node"].to_numpy(), matrix(leaf["point"].combine_chunks(), kind)
        near, far = nearest_of(points[None], np.ones((1, len(ids)), dtype=bool), DEGREE)
        return pa.Table.from_batches([shortest(np.repeat(ids, near.shape[2]), ids[near].ravel(), far.ravel(), DEGREE)])

    dealt = stored(nodes.mapInArrow(leaves, "node long, point binary, leaves array<long>"), "leaves").select("node", "point", F.explode("leaves").alias("leaf"))
    return small_leaves(dealt, kind, seed).groupBy("leaf").applyInArrow(link, LINKS)


def build_graph(nodes: DataFrame, kind: str, seed: int = 5) -> DataFrame:
    """Each node's neighbours as ``node`` and ``others``, from nodes (node, point as bytes of ``kind``)."""
    total = nodes.count()
    sample = matrix(pd.Series([r["point"] for r in nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("point").collect()], dtype=object), kind)
    graph = stored(keep_nearest(leaf_edges(nodes, sample, total, kind, seed), DEGREE), "graph")

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for groups in (batch.column(0).slice(i, 500) for i in range(0, batch.num_rows, 500)):
                size = groups.value_lengths().to_numpy()
                here = np.arange(size.max()) < size[:, None]
                others, points, reach = groups.flatten().flatten()
                flat = matrix(points, kind)
                ids, reaches, places = np.zeros(here.shape, dtype=np.int64), np.zeros(here.shape, dtype=np.float32), np.zeros((*here.shape, flat.shape[1]))
                ids[here], reaches[here], places[here] = others.to_numpy(), reach.to_numpy(), flat
                near, far = nearest_of(places, here, MET)
                closer = here[:, :, None] & np.isfinite(far) & (far <= reaches[:, :, None])
                group, place, _ = np.nonzero(closer)
                found.append((ids[group, place], ids[group, near[closer]], far[closer]))
            if found:
                yield shortest(*(np.concatenate(c) for c in zip(*found)), DEGREE)

    changed = 1.0
    while changed > SETTLED:
        reach = F.when(F.size("far") == DEGREE, F.element_at("far", -1)).otherwise(F.lit(float("inf"))).cast("float")
        reaching = nodes.join(graph.select("node", reach.alias("reach")), "node", "left").select(F.col("node").alias("other"), "point", F.coalesce("reach", F.lit(float("inf")).cast("float")).alias("reach"))
        known = both_ways(graph).select("node", F.explode("others").alias("other")).join(reaching, "other")
        groups = known.groupBy("node").agg(F.collect_list(F.struct("other", "point", "reach")).alias("met")).select("met")
        closer = stored(keep_nearest(graph.union(groups.mapInArrow(introduce, LINKS)), DEGREE), "graph")
        before = closer.join(graph.select("node", F.col("others").alias("before")), "node", "left")
        new = F.size(F.array_except("others", F.coalesce("before", F.array().cast("array<long>"))))
        changed = before.select(F.coalesce(F.sum(new) / F.sum(F.size("others")), F.lit(0.0))).first()[0]
        graph = closer
    return stored(both_ways(graph), "graph")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, kind: str, width: int = WIDTH) -> DataFrame:
    """The ``width`` nearest nodes that greedy search finds for each query (query, sought as bytes of ``kind``)."""
    pivots = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(PIVOTS).toPandas()
    starts, places = matrix(pivots["point"], kind), pivots["node"].to_numpy()
    middle = starts.mean(axis=0) if len(starts) else 0.0

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            sought, near = matrix(batch.column(1), kind) - middle, starts - middle
            far = np.sqrt(np.maximum((near**2).sum(axis=1) - 2 * sought @ near.T + (sought**2).sum(axis=1)[:, None], 0))
            near = np.argsort(far, axis=1)[:, :width]
            query = np.repeat(batch.column(0).to_numpy(), near.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(places[near].ravel()), pa.array(np.take_along_axis(far, near, axis=1).ravel().astype(np.float32))], ["query", "node", "far"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (matrix(batch.column(i), kind) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.sqrt(((one - two) ** 2).sum(axis=1)).astype(np.float32))], ["query", "node", "far"])

    def state(near: Column, seen: Column) -> list[Column]:
        """The ``width`` nearest nodes (far, node, done), all nodes met, and the nodes to look at next."""
        best = F.slice(F.sort_array(near), 1, width)
        return [F.col("query"), best.alias("near"), seen.alias("seen"), F.slice(F.filter(best, lambda n: ~n["done"]), 1, EXPAND)["node"].alias("turn")]

    first = queries.mapInArrow(enter, "query long, node long, far float").groupBy("query").agg(F.collect_list(F.struct("far", "node", F.lit(False).alias("done"))).alias("near"))
    found = stored(first.select(*state(F.col("near"), F.col("near.node"))), "search")
    while not found.where(F.size("turn") > 0).isEmpty():
        met = found.select("query", F.explode("turn").alias("node")).join(graph, "node").groupBy("query").agg(F.flatten(F.collect_list("others")).alias("others"))
        new = met.join(found.select("query", "seen"), "query").select("query", F.explode(F.array_except("others", "seen")).alias("node"))
        far = new.join(nodes, "node").join(queries, "query").select("query", "node", "point", "sought").mapInArrow(measure, "query long, node long, far float")
        added = far.groupBy("query").agg(F.collect_list(F.struct("far", "node", F.lit(False).alias("done"))).alias("added"))
        looked = F.transform("near", lambda n: F.struct(n["far"].alias("far"), n["node"].alias("node"), (n["done"] | F.array_contains("turn", n["node"])).alias("done")))
        more = F.coalesce("added", F.array().cast("array<struct<far:float,node:long,done:boolean>>"))
        found = stored(found.join(added, "query", "left").select(*state(F.concat(looked, more), F.concat("seen", more["node"]))), "search")
    return found.select("query", F.explode("near.node").alias("node"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` (a condition on vec_id) selects, by an index of all rows."""
    kind = kind_of(vectors, vector_col)
    rows = valid_vectors(vectors, id_col, vector_col, kind).distinct()
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = stored(rows.withColumn("rank", rank).where(F.col("rank") <= k + 1), "vector-members")

    nodes = stored(members.where("rank = 1").select(F.col("vec_id").alias("node"), F.col("vector").alias("point")), "nodes")
    queries = stored(rows.where(is_query).select(F.col("vec_id").alias("query"), F.col("vector").alias("sought")), "queries")
    found = search(build_graph(nodes, kind), nodes, queries, kind)
    group = members.where("rank = 1").select(F.col("vec_id").alias("node"), "vector")
    others = found.join(group, "node").join(members.select("vec_id", "vector"), "vector").where("vec_id != query")
    pairs = others.join(queries, "query")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.sqrt(((matrix(batch.column(2), kind) - matrix(batch.column(3), kind)) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(apart, pa.float64())], ["query_id", "vec_id", "score"])

    scored = pairs.select("query", "vec_id", "vector", "sought").mapInArrow(measure, "query_id long, vec_id long, score double")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return nearest_vectors(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
