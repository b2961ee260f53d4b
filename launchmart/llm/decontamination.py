"""Passages of benchmark items in training documents, by winnowing.

Words are runs of ASCII letters, digits and any other characters beyond ASCII, with
A-Z lower-cased. Every run of SPAN words of an item is a window; an item with fewer
words is one window as a whole. A document's word is hit when it lies in an occurrence
of a window.

1. Fingerprints: of every GRAM consecutive words the hash is taken, and of every SPAN
   words the smallest of these hashes is kept. It depends on nothing but those words, so
   any SPAN words that a document shares with an item give both the same fingerprint.
   A short window's fingerprint is the hash of all its words.
2. The items' fingerprints set bits in a filter of fixed size, which every task gets.
   More items make it let more through, and never change the result.
3. Where a fingerprint passes, the words around it are compared as a whole: the window's
   128-bit key is joined with the items' keys.
4. Documents hit by the same set of windows share the look-up of its items, so a passage
   that very many documents and items share costs one row a document.

Null and empty texts have no words; an empty table of items hits nothing. Rows that
repeat give the same result each. Items that repeat count once by their id, and items
without an id hit words but are not listed. Texts are read whole, whatever their length,
and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import read, stored
from launchmart.llm.words import LOWER, MARKS, Substrings, mix, slices, spans, utf8

GRAM, SPAN = 5, 10
FILTER_BITS = 26
WINDOW = "a long, b long, length int"


def runs(word: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``most``: the hashes of that many consecutive words, by where they begin."""
    run = np.zeros(len(word), dtype=np.uint64)
    for k in range(min(most, len(word))):
        run = mix(run[: len(word) - k] * np.uint64(3) + word[k:])
        yield k + 1, run


def least_of(grams: np.ndarray) -> np.ndarray:
    """The smallest hash of every SPAN words."""
    n = len(grams) - (SPAN - GRAM)
    least = grams[: max(n, 0)].copy()
    for k in range(1, SPAN - GRAM + 1 if n > 0 else 0):
        np.minimum(least, grams[k : k + n], out=least)
    return least


def window_keys(word: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    a = b = np.full(len(at), length, dtype=np.uint64)
    for k in range(length):
        a, b = mix(a * np.uint64(3) + word[at + k]), mix(b * np.uint64(5) + (word[at + k] ^ a))
    return a.view(np.int64), b.view(np.int64)


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the row of every word, and where each row's words begin and the last end."""
    data, edges = utf8(texts)
    row, begin, end = spans(data, edges, MARKS)
    return Substrings(LOWER[data])(begin, end), row, np.searchsorted(row, np.arange(len(texts) + 1))


def fingerprints(word: np.ndarray, row: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the ``lengths`` of windows: where they begin, and their fingerprints; none crosses rows."""
    for length, run in runs(word, max(lengths | {GRAM}) if lengths - {SPAN} else GRAM):
        found = [(length, run)] if length in lengths and length < SPAN else []
        if length == GRAM and SPAN in lengths:
            found.append((SPAN, least_of(run)))
        for n, marks in found:
            at = np.flatnonzero(row[: len(marks)] == row[n - 1 : n - 1 + len(marks)])
            yield n, at, marks[at]


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item_id, key, length and fingerprint of every window of the items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            word, row, cuts = split(part.column(1))
            size = np.diff(cuts)
            for n, at, marks in fingerprints(word, row, set(range(1, SPAN + 1))):
                whole = np.ones(len(at), dtype=bool) if n == SPAN else size[row[at]] == n
                a, b = window_keys(word, at[whole], n)
                ids = part.column(0).take(pa.array(row[at[whole]]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(a), pa.array(b), pa.array(np.full(len(a), n, dtype=np.int32)), pa.array(marks[whole].view(np.int64))], ["item_id", "a", "b", "length", "mark"])

    kind = items.schema[id_col].dataType.simpleString()
    return items.select(id_col, text_col).mapInArrow(cut, f"item_id {kind}, {WINDOW}, mark long")


def filter_of(marks: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all ``mark``s pass and few other hashes do, from 2 ** FILTER_BITS bits."""
    slot = F.shiftrightunsigned("mark", 64 - FILTER_BITS)
    bits = marks.select((slot / 64).cast("int").alias("place"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(mark, {64 - FILTER_BITS}) % 64 as int))").alias("bit"))
    found = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    full = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    full[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    shared = marks.sparkSession.sparkContext.broadcast(full)

    def passes(hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - FILTER_BITS)
        return (shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    return passes


def candidate_windows(docs: DataFrame, passes: Callable[[np.ndarray], np.ndarray], lengths: set[int], id_col: str, text_col: str) -> DataFrame:
    """For each document a row with its ``n_words``, and one for each distinct window that may be an item's, with all places ``at`` which it begins."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_words", "a", "b", "length", "at"]
        for part in slices(batches, 2):
            word, row, cuts = split(part.column(2))
            none = [pa.nulls(part.num_rows, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.diff(cuts)), *none], names)
            for n, at, marks in fingerprints(word, row, lengths):
                at = at[passes(marks)]
                if not len(at):
                    continue
                a, b = window_keys(word, at, n)
                order = np.lexsort((b, a, row[at]))
                at, a, b = at[order], a[order], b[order]
                first = np.flatnonzero(np.r_[True, (np.diff(row[at]) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)])
                places = pa.ListArray.from_arrays(pa.array(np.r_[first, len(at)].astype(np.int32)), pa.array((at - cuts[row[at]]).astype(np.int32)))
                of = pa.array(row[at[first]])
                yield pa.RecordBatch.from_arrays([part.column(0).take(of), part.column(1).take(of), pa.nulls(len(first), pa.int64()), pa.array(a[first]), pa.array(b[first]), pa.array(np.full(len(first), n, dtype=np.int32)), places], names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, text_key long, n_words long, {WINDOW}, at array<int>")


def covered(hits: str) -> F.Column:
    """Number of words in at least one of the windows that begin ``at`` places and have a ``length``."""
    ranges = F.flatten(F.transform(hits, lambda h: F.transform(h["at"], lambda p: F.struct(p.alias("begin"), (p + h["length"]).alias("end")))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda so_far, r: F.struct(F.greatest(so_far["end"], r["end"]).alias("end"), (so_far["n"] + F.greatest(r["end"] - F.greatest(so_far["end"], r["begin"]), F.lit(0))).alias("n"))
    return F.aggregate(F.array_sort(ranges), none, add, lambda done: done["n"])


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit and the ``items`` whose passages occur, as sorted texts of their ids."""
    pieces = stored(item_windows(items, item_col, item_text_col).distinct(), "item-windows")
    windows = stored(pieces.select("a", "b", "length").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    lengths = {r.length for r in windows.select("length").distinct().collect()}
    found = stored(candidate_windows(docs, filter_of(pieces.select("mark")), lengths, id_col, text_col), "candidate-windows")

    hits = found.where("n_words is null").join(windows, ["a", "b", "length"]).groupBy("doc_id", "text_key")
    hits = hits.agg(F.collect_list(F.struct("at", "length")).alias("hits"), F.array_sort(F.collect_set("window")).alias("windows"))
    key = F.sha2(F.array_join(F.col("windows").cast("array<string>"), ","), 256)
    hits = stored(hits.select("doc_id", "text_key", covered("hits").alias("n_hit"), key.alias("set_key"), "windows"), "hit-documents")

    named = pieces.where("item_id is not null").join(windows, ["a", "b", "length"]).select("window", F.col("item_id").cast("string").alias("item"))
    sets = hits.groupBy("set_key").agg(F.first("windows").alias("windows")).select("set_key", F.explode("windows").alias("window"))
    listed = stored(sets.join(named, "window").groupBy("set_key").agg(F.array_sort(F.collect_set("item")).alias("items")), "hit-items")

    hits = hits.drop("windows").join(listed, "set_key", "left").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_hit", "items")
    rows = found.where("n_words is not null").join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
