"""Drawing the documents that look most like a target set of texts.

A text's features are its words and pairs of neighbouring words, hashed to BUCKETS
buckets by CRC-32. A bucket gains what its share of the target's features exceeds its
share of the documents' by, as a logarithm; a document's weight is its features' mean
gain. Adding Gumbel noise made from the id and drawing the highest scores samples
without replacement in proportion to the weights' exponentials.

The CRC of very many short spans is taken without a loop over them. CRC-32 is linear but
for a constant that depends on the length alone, so a byte adds a fixed value that
depends on the byte and its distance from the end. These values come from a table,
and ``bitwise_xor.reduceat`` folds them over every span. The second word of a pair adds
what it adds alone. Spans longer than the table are folded block by block, each block
taking up the state that the one before it left.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. Null and empty texts have no features and a weight of 0. Rows that repeat
are separate documents, and a null id counts as an empty one and loses ties. Empty tables
are no exception: without documents nothing is drawn, without a target all gains come from
the documents' side. Texts are read whole, and other columns are not read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.llm.tables import read, stored
from launchmart.llm.words import LOWER, MARKS, slices, spans, utf8

BUCKETS = 10_000
#: Distances from the end that the table covers.
REACH = 1024
SPACE = 0x20


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds at each distance from the end, and the constant of each length."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(bytes(1)) for b in range(256)], dtype=np.uint32)
    table = np.empty((REACH, 256), dtype=np.uint32)
    table[0] = one
    for d in range(1, REACH):
        table[d] = table[d - 1] >> np.uint32(8) ^ one[table[d - 1] & np.uint32(255)]
    return table.ravel(), np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def long_crc(span: np.ndarray) -> int:
    """CRC-32 of a span of any length, block by block."""
    table, _ = tables()
    away = np.arange(REACH - 1, -1, -1) * 256
    state, at = 0, 0
    while at < len(span):
        end = at + ((len(span) - at) % REACH or REACH)
        block = span[at:end].astype(np.int64)
        if at:
            block[:4] ^= np.frombuffer(state.to_bytes(4, "little"), dtype=np.uint8)
        state, at = int(np.bitwise_xor.reduce(table[away[REACH - (end - at) :] + block])), end
    return state ^ zlib.crc32(bytes(len(span)))


def feature_crcs(data: np.ndarray, row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every word, and of every word with a space and the next one; the latter means nothing where a row ends."""
    if not len(begin):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)
    table, constant = tables()
    size = end - begin
    first = np.cumsum(size) - size
    byte = data[np.arange(size.sum()) + np.repeat(begin - first, size)]
    away = np.repeat(first + size - 1, size) - np.arange(len(byte))
    fold = lambda distance: np.bitwise_xor.reduceat(table[np.minimum(distance, REACH - 1) * 256 + byte], first)
    alone = fold(away)
    after = np.r_[size[1:], 0]
    pair = fold(away + np.repeat(after + 1, size)) ^ table[np.minimum(after, REACH - 1) * 256 + SPACE] ^ np.r_[alone[1:], np.uint32(0)]
    words, pairs = alone ^ constant[np.minimum(size, REACH)], pair ^ constant[np.minimum(size + 1 + after, REACH)]
    for i in np.flatnonzero(size > REACH):
        words[i] = long_crc(data[begin[i] : end[i]])
    for i in np.flatnonzero((size + 1 + after > REACH) & (np.r_[row[1:], -1] == row)):
        pairs[i] = long_crc(np.concatenate([data[begin[i] : end[i]], [SPACE], data[begin[i + 1] : end[i + 1]]]))
    return words, pairs


def hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_words and the buckets of all features, two bytes each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            data, edges = utf8(part.column(1))
            row, begin, end = spans(data, edges, MARKS)
            words, pairs = ((c % np.uint32(BUCKETS)).astype(np.uint16) for c in feature_crcs(LOWER[data], row, begin, end))
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            features = [words[a:b].tobytes() + pairs[a : max(b - 1, a)].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(cuts)), pa.array(features, pa.binary())], ["doc_id", "n_words", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(split, f"doc_id {kind}, n_words long, features binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Features in each bucket; one row per bucket reaches Spark's driver."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), dtype=np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in features.select("features").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of a unit is 1; every bucket counts one feature more than it has."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weighed(rows: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and the mean gain as ``weight``, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), dtype=np.uint16) for f in batch.column(2)]
            weight = [int(gain[f].sum()) // max(len(f), 1) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(f) for f in found], pa.int64()), pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "n_words", "features").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, and the rank of those drawn.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn.
    Scores are whole numbers from a range that doesn't grow with the documents, so ranks
    are counted from the number of documents at each score, and no task sorts them all.
    """
    rows = stored(hashed(docs, id_col, text_col), "hashed-features")
    wanted = hashed(target.select(F.lit(0).alias("doc_id"), F.col(target_text_col).alias("text")), "doc_id", "text")
    scored = weighed(rows, gains(bucket_counts(rows), bucket_counts(wanted)))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    scored = stored(scored.withColumn("score", F.col("weight") + noise), "document-scores")

    able = F.col("n_words") >= least_words
    levels = stored(scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")), "score-levels")
    most = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")).where(F.col("before") < most)
    placed = scored.join(levels, "score", "left")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    columns = ["doc_id", "n_features", "weight", "score"]
    near = placed.where(able & F.col("before").isNotNull()).withColumn("place", place)
    rest = placed.where(~able | F.col("before").isNull()).select(*columns, F.lit(None).cast("long").alias("rank"))
    return near.select(*columns, F.when(F.col("place") <= most, F.col("place")).cast("long").alias("rank")).union(rest)


def benchmark_like(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark."""
    return draw_like(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
