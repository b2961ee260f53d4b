"""Near copies of documents, by HyperMinHash.

A document is the set of its runs of five words, lower-cased. Documents with the
same set form one class at once; everything below works on classes.

1. Sketch: the set's hashes are dealt to REGISTERS buckets, and each keeps its
   smallest hash as a leading-zero count and the mantissa bits after it, two bytes
   in all. Empty buckets borrow from the next one when bands are made.
2. Candidates: bands of consecutive registers are hashed. Of a band's bucket with
   up to SMALL classes all pairs are candidates. In a larger one every class is
   compared with a few others only: the one that shares the most bands with
   anything, and PIVOTS chosen by hash. All buckets choose alike, so a large group
   mostly meets the same few in every band, and each pair is compared once.
3. The share of equal registers, corrected for accidental agreement, estimates
   the Jaccard similarity and drops candidates that are clearly too far apart.
4. The rest are verified on their full sets, and connected components follow.
5. A large bucket whose members all came into one component is settled. The
   classes of the others are joined by their rarest runs of words, which finds every
   pair of them that reaches the similarity, and steps 3 and 4 run once more.

A document with fewer than five words is the one run of all its words. Null, empty
and blank texts have no set: they stand alone. Rows that repeat are copies; rows
without an id belong to a component but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import read, stored
from launchmart.llm.words import LOWER, Substrings, mix, slices, spans, utf8

WIDTH = 5
REGISTERS = 128
MANTISSA = 10
BAND = 5
SMALL = 8
PIVOTS = 1
#: Counters that the runs of words share when they are put in order of their frequency.
SLOTS = 1 << 20
#: Standard errors by which an estimate may miss the threshold and still be verified.
SLACK = 5.0


def shingles(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words."""
    data, edges = utf8(texts)
    row, begin, end = spans(data, edges)
    word = Substrings(LOWER[data])(begin, end)
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    run = np.zeros(max(len(word) - width + 1, 0), dtype=np.uint64)
    for k in range(width if len(run) else 0):
        run = mix(run * np.uint64(3) + word[k : k + len(run)])
    found = []
    for a, b in zip(cuts, cuts[1:]):
        if 0 < b - a < width:
            short = np.full(1, b - a, dtype=np.uint64)
            for w in word[a:b]:
                short = mix(short * np.uint64(5) + w)
            found.append(short)
        else:
            found.append(np.unique(run[a : max(b - width + 1, a)]))
    return found


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a sorted set: leading zeros of the smallest hash of each bucket and its next bits; 0 if empty."""
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    buckets = np.arange(REGISTERS, dtype=np.uint64)
    first = np.searchsorted(hashes, buckets << shift)
    least = hashes[np.minimum(first, len(hashes) - 1)]
    full = (first < len(hashes)) & (least >> shift == buckets)
    mantissa, exponent = np.frexp(((least << np.uint64(REGISTERS.bit_length() - 1)) | np.uint64(1)).astype(np.float64))
    tail = ((2 * mantissa - 1) * (1 << MANTISSA)).astype(np.int64)
    return np.where(full, (np.minimum(64 - exponent, 62) + 1 << MANTISSA) + tail, 0).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Hashes of the bands of a sketch that has at least one full register."""
    full = np.flatnonzero(registers)
    filled = registers[full[np.searchsorted(full, np.arange(REGISTERS)) % len(full)]].astype(np.uint64)
    bands = filled[: REGISTERS // BAND * BAND].reshape(-1, BAND)
    key = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        key = mix(key * np.uint64(7) + column)
    return key.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, corrected for registers that agree by chance."""
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / used
    chance = 1.0 / (3 << MANTISSA - 1)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            sets = shingles(part.column(1))
            keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            registers = [sketch(s).tobytes() if len(s) else None for s in sets]
            size = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), size, pa.array(keys, pa.binary()), pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_key", "registers"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(summarise, f"doc_id {kind}, n_shingles long, set_key binary, registers binary")


def banded(classes: DataFrame) -> DataFrame:
    """Each class as ``node`` with the hashes of all ``bands`` of its sketch."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(np.frombuffer(r.as_py(), dtype=np.uint16)) for r in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["node", "bands"])

    return classes.select("set_key", "registers").mapInArrow(bands, "node binary, bands array<long>")


def shared_buckets(dealt: DataFrame) -> DataFrame:
    """The rows (node, bucket) whose bucket holds others too, with its size ``n``."""
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(dealt.join(sizes, "bucket"), "bucket-members")


def candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that share a bucket of size ``n``, as the module describes."""
    central = members.groupBy("node").agg(F.sum("n").alias("links"))
    small, large = members.where(F.col("n") <= SMALL), members.where(F.col("n") > SMALL)
    pairs = small.select("bucket", F.col("node").alias("a")).join(small.select("bucket", F.col("node").alias("b")), "bucket").where("a < b").select("a", "b")
    ranked = large.join(central, "node")
    chosen = [F.max_by("node", F.struct("links", "node"))] + [F.max_by("node", F.xxhash64("node", F.lit(i))) for i in range(PIVOTS)]
    pivots = ranked.groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
    stars = large.join(pivots, "bucket").select("node", F.explode("pivots").alias("pivot")).where("node != pivot")
    return pairs.union(stars.select(F.least("node", "pivot"), F.greatest("node", "pivot"))).distinct()


def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the classes in large buckets that hold several components."""
    large = members.where(F.col("n") > SMALL).select("node", "bucket").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = large.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).where("least != greatest")
    return large.join(mixed.select("bucket"), "bucket", "left_semi").select("node", "root").distinct()


def sharing_rare_runs(full: DataFrame, left: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``left`` in different components that may reach the similarity, by their rarest runs of words.

    Sets of n runs that reach the similarity p share one of their first ``n - p * n + 1``
    in any common order, and of the smaller set the first ``n - 2 * p / (1 + p) * n + 1``
    are enough. Rare runs come first, by counts that several runs may share:
    that makes the order less sharp, and the result no smaller.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for s in batch.column(0):
                np.add.at(total, np.frombuffer(s.as_py(), dtype=np.uint64) % np.uint64(SLOTS), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    sets = stored(full.withColumnRenamed("set_key", "node").join(left, "node").select("node", "root", "hashes"), "unsettled-sets")
    counts = sets.select("hashes").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, dtype=np.int64)
    common[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    common = full.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256)):
            row, run, size, at = [], [], [], []
            for i, s in enumerate(batch.column(2)):
                hashes = np.frombuffer(s.as_py(), dtype=np.uint64)
                n = common.value[hashes % np.uint64(SLOTS)]
                first = np.lexsort((hashes, n))[: len(hashes) + 1 + -percent * len(hashes) // 100]
                place = np.flatnonzero(n[first] > 1)
                row.append(np.full(len(place), i)), run.append(hashes[first[place]]), size.append(np.full(len(place), len(hashes))), at.append(place)
            row, run, size, at = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (row, run, size, at))
            columns = [pa.array(run.astype(np.uint64).view(np.int64)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(size), pa.array(at)]
            yield pa.RecordBatch.from_arrays(columns, ["run", "node", "root", "size", "at"])

    runs = stored(sets.mapInArrow(rarest, "run long, node binary, root binary, size long, at long"), "rare-runs")
    mixed = runs.groupBy("run").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).where("least != greatest")
    runs = stored(runs.join(mixed.select("run"), "run", "left_semi"), "rare-runs")
    side = lambda end: runs.select("run", F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("root", "size", "at")])
    # What two sets share is at most what follows the first run they have in common.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    reach = most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    enough = F.floor(F.col("size_a") * (100 - percent) / (100 + percent)) + 1
    one, two = side("a").where(F.col("at_a") < enough), side("b")
    smaller = F.struct("size_a", "a") < F.struct("size_b", "b")
    pairs = one.join(two, (one["run"] == two["run"]) & smaller & (F.col("root_a") != F.col("root_b")) & reach)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_components(docs: DataFrame, classes: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``node`` and ``root`` of every class that is similar to another one."""
    members = shared_buckets(banded(classes).select("node", F.explode("bands").alias("bucket")))
    pairs = promising_pairs(classes, candidates(members), percent)
    full = full_sets(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), id_col, text_col)
    found = stored(links(full, pairs, percent), "links")
    roots = components(found)
    left = stored(unsettled(members, roots), "unsettled")
    if left.isEmpty():
        return roots
    full = full_sets(docs, classes, left.select(F.col("node").alias("set_key")), id_col, text_col)
    more = stored(links(full, promising_pairs(classes, sharing_rare_runs(full, left, percent), percent), percent), "links")
    return roots if more.isEmpty() else components(found.union(more))


def promising_pairs(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and sketches leave it open that they reach the similarity."""
    share = percent / 100
    least = share - SLACK * float(np.sqrt(share * (1 - share) / REGISTERS))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for i in (2, 3))
            used = np.minimum((one > 0).sum(axis=1), (two > 0).sum(axis=1))
            near = pa.array((estimate(one, two) >= least) | (used < REGISTERS // 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(near)

    side = lambda name: classes.select(F.col("set_key").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return stored(sized.select("a", "b", "registers_a", "registers_b").mapInArrow(promising, "a binary, b binary"), "candidate-pairs")


def full_sets(docs: DataFrame, classes: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``set_key`` and all ``hashes`` of the classes whose keys are ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            found = shingles(part.column(0))
            keys = [blake2b(s.tobytes(), digest_size=16).digest() for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], ["set_key", "hashes"])

    needed = wanted.join(classes.select("set_key", "member"), "set_key")
    texts = docs.select(F.col(id_col).alias("member"), F.col(text_col).alias("text")).join(needed.select("member").distinct(), "member", "left_semi")
    return stored(texts.select("text").mapInArrow(sets, "set_key binary, hashes binary").join(needed.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "shingle-sets")


def links(full: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256)):
            near = []
            for x, y in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(v.as_py(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(one, two, assume_unique=True))
                near.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(full.select(F.col("set_key").alias("a"), F.col("hashes").alias("one")), "a").join(full.select(F.col("set_key").alias("b"), F.col("hashes").alias("two")), "b")
    return both.select("a", "b", "one", "two").mapInArrow(verify, "a binary, b binary")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every end of an edge (a, b).

    Each round takes the smallest root among neighbours and then the root's own
    root, so long chains take few rounds.
    """
    ways = stored(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    roots = stored(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        seen = ways.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(seen, "node").select("node", F.least("root", "near").alias("next"), "root")
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        new = stored(lower.join(jump, "next").select("node", F.least("next", "above").alias("root"), (F.least("next", "above") != F.col("root")).alias("moved")), "roots")
        roots = new.select("node", "root")
        if new.where("moved").isEmpty():
            return roots


def find_near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and whether it is the one that stays."""
    rows = stored(sketches(docs, id_col, text_col), "sketches")
    classes = rows.where("set_key is not null").groupBy("set_key", "n_shingles", "registers").agg(F.min("doc_id").alias("member"))
    classes = stored(classes, "set-classes")
    roots = linked_components(docs, classes, percent, id_col, text_col)
    joined = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    named = joined.join(joined.groupBy("root").agg(F.min("member").alias("component_id")), "root").select("set_key", "component_id")
    found = rows.drop("registers").join(named, "set_key", "left").withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id."""
    dropped = find_near_copies(docs, percent, id_col, text_col).where("not kept").select(F.col("doc_id").alias("_near_copy")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_near_copy"), "left_anti")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among the documents, and which document of each stays."""
    return find_near_copies(read(spark, sf_dir, "documents"))
