"""Removing passages that repeat, within a document or across documents.

Every byte covered by a string of LENGTH bytes that also starts anywhere else goes.
Comparing all such strings directly would shuffle the corpus many times over, so:

1. In each string the run of GRAM bytes with the smallest hash is its anchor. Equal
   strings have equal anchors at the same place, and neighbouring strings mostly
   share theirs, so a document becomes short runs of strings with one anchor each.
2. Runs whose anchor occurs once in the corpus hold nothing that repeats.
3. A run that occurs as a whole elsewhere repeats as a whole.
4. One copy of each other run is cut where the longer side of the anchor changes.
   Every string of a part then holds the anchor and SIDE bytes on that side, and the
   parts meet by both, so one common anchor is spread over many tasks. Their strings
   are sorted as suffixes cut at LENGTH: multikey quicksort, eight bytes at a time, to a
   shallow depth, then blind tries, which look only at the places where strings part.

Null and empty texts, and texts shorter than LENGTH, repeat nothing. Rows that repeat
are separate documents, so their texts of LENGTH bytes and more go entirely. Very long
texts are handled whole, one at a time. An empty table gives an empty result, and
columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import read, stored
from launchmart.llm.words import Substrings, slices, utf8

LENGTH = 200
GRAM = 32
#: Of the bytes beside its anchor, a string has at least this many on one side.
SIDE = (LENGTH - GRAM) // 2
#: Eight-byte steps of the multikey quicksort before blind tries take over.
SHALLOW = 6
SORT_BYTES = 1 << 22


def anchored_runs(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: row, first start, number of starts, bytes from there to the anchor, anchor hash, whole run's hash."""
    span = LENGTH - GRAM + 1
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    text, at = Substrings(data), np.arange(len(data) - GRAM + 1)
    least = (text(at, at + GRAM) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[span - width :][: len(data) - LENGTH + 1])
    size = np.maximum(np.diff(edges) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(size)), size)
    start = np.arange(len(row)) + np.repeat(edges[:-1] - np.r_[0, np.cumsum(size)[:-1]], size)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]) if len(row) else row
    count = np.diff(np.r_[first, len(row)])
    begin, anchor = start[first], anchor[first]
    return row[first], begin, count, anchor - begin, text(anchor, anchor + GRAM), text(begin, begin + count - 1 + LENGTH)


def parts(body: bytes, begin: int, n: int, lead: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A run's part with the longer side before the anchor and the one with it behind: what they meet by, begin, n and bytes."""
    before = min(max(lead - SIDE + 1, 0), n)
    anchor = begin + lead
    for first, count, side in ((begin, before, anchor - SIDE), (begin + before, n - before, anchor)):
        if count:
            meet = int.from_bytes(blake2b(body[side : side + SIDE + GRAM], digest_size=8).digest(), "little", signed=True)
            yield meet, first, count, body[first : first + count - 1 + LENGTH]


def repeated_strings(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the LENGTH bytes at each ``start`` equal those at another start of the same group."""
    words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    found, left = np.zeros(len(start), dtype=bool), np.arange(len(start))

    def split(left: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by the keys; members of groups of two and more, and their group numbers."""
        order = np.lexsort(keys[::-1])
        new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)] if len(left) else np.zeros(0, dtype=bool)
        number = np.cumsum(new)
        kept = np.bincount(number, minlength=1)[number] > 1
        return left[order][kept], number[kept]

    left, number = split(left, group)
    for depth in range(SHALLOW):
        left, number = split(left, number, words[start[left] + 8 * depth].astype(np.uint64))
    steps = np.arange(SHALLOW, LENGTH // 8) * 8
    while len(left):
        pivot = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        size = np.diff(np.r_[pivot, len(left)])
        head = np.repeat(left[pivot], size)
        parts = np.full(len(left), LENGTH)
        for a in range(0, len(left), 1 << 16):
            here = slice(a, a + (1 << 16))
            differ = words[start[left[here], None] + steps] != words[start[head[here], None] + steps]
            parts[here] = np.where(differ.any(axis=1), steps[differ.argmax(axis=1)], LENGTH)
        same = parts == LENGTH
        several = np.repeat(np.add.reduceat(same, pivot) > 1, size)
        found[left[same & several]] = True
        left, number, parts = left[~same], number[~same], parts[~same]
        left, number = split(left, number, parts, words[start[left] + parts].astype(np.uint64))
    return found


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed ``spans`` (begin, end in bytes)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            hashes, count = np.unique(anchored_runs(*utf8(part.column(0)))[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count)], ["anchor", "n"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            data, edges = utf8(part.column(1))
            row, begin, count, lead, anchor, whole = anchored_runs(data, edges)
            found = [pa.array(x) for x in (begin - edges[row], count, lead, anchor.view(np.int64), whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *found], ["key", "begin", "n", "lead", "anchor", "whole"])

    # Both lists of anchors are stored before they are joined: Spark can then split the rows of a common one.
    repeated = stored(rows.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("uses")).where("uses > 1").select("anchor"), "repeated-anchors")
    found = rows.select("key", "text").mapInArrow(runs, "key binary, begin long, n long, lead long, anchor long, whole long")
    shared = stored(found.join(repeated, "anchor"), "shared-runs")
    distinct = stored(shared.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("key", "begin", "n", "lead")).alias("at")), "distinct-runs")
    open_anchors = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("uses").alias("least")).where("kinds > 1 and least = 1").select("anchor"), "open-anchors")
    wanted = distinct.join(open_anchors, "anchor").groupBy("at.key").agg(F.collect_list(F.struct("at.begin", "at.n", "at.lead", (F.col("uses") == 1).alias("single"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            out = []
            for key, body, found in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist()):
                data = body.encode()
                out += [(meet, key, begin, n, r["single"], piece) for r in found for meet, begin, n, piece in parts(data, r["begin"], r["n"], r["lead"])]
            yield pa.RecordBatch.from_pylist([dict(zip(RUNS.names, x)) for x in out], schema=RUNS)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches([], schema=RUNS)
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch.cast(RUNS)])])
            if held.nbytes > SORT_BYTES:
                meet = held.column("meet").to_numpy()
                whole = int(np.searchsorted(meet, meet[-1]))
                if whole:
                    yield from strings(held.slice(0, whole))
                    held = held.slice(whole)
        yield from strings(held)

    def strings(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        meet, begin, n, single = (table.column(c).to_numpy() for c in ("meet", "begin", "n", "single"))
        data = np.frombuffer(b"".join(table.column("body").to_pylist()) + bytes(8), dtype=np.uint8)
        place = np.r_[0, np.cumsum(n - 1 + LENGTH)[:-1]]
        run = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(run)) - np.repeat(np.r_[0, np.cumsum(n)[:-1]], n)
        hit = repeated_strings(data, place[run] + offset, meet[run]) & single[run]
        first = np.flatnonzero(hit & ~np.r_[False, hit[:-1] & (run[1:] == run[:-1])])
        last = np.flatnonzero(hit & ~np.r_[hit[1:] & (run[1:] == run[:-1]), False])
        key = table.column("key").combine_chunks().take(pa.array(run[first]))
        yield pa.RecordBatch.from_arrays([key, pa.array(begin[run[first]] + offset[first]), pa.array(last - first + 1)], ["key", "begin", "n"])

    texts = rows.select("key", "text").join(wanted, "key").dropDuplicates(["key"])
    met = texts.select("key", "text", "runs").mapInArrow(cut, "meet long, key binary, begin long, n long, single boolean, body binary")
    partly = met.repartition("meet").sortWithinPartitions("meet").mapInArrow(sort_runs, "key binary, begin long, n long")
    wholly = shared.join(distinct.where("uses > 1").select("anchor", "whole"), ["anchor", "whole"]).select("key", "begin", "n").distinct()
    spans = partly.union(wholly).groupBy("key").agg(F.collect_list(F.struct("begin", "n")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            columns = [[], [], [], [], []]
            for body, found in zip(part.column(1), part.column(2)):
                data = np.frombuffer(body.as_py().encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for r in found.as_py() or ():
                    change[r["begin"]] += 1
                    change[r["begin"] + r["n"] - 1 + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                turn = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                cuts = [{"begin": int(a), "end": int(b)} for a, b in zip(turn[::2], turn[1::2])]
                for column, value in zip(columns, (len(data), int(gone.sum()), len(cuts), sha256(data[~gone].tobytes()).hexdigest(), cuts)):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    joined = rows.join(spans, "key", "left").select("doc_id", "text", "found")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<begin:long,end:long>>")


RUNS = pa.schema([("meet", pa.int64()), ("key", pa.binary()), ("begin", pa.int64()), ("n", pa.int64()), ("single", pa.bool_()), ("body", pa.binary())])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of what stays."""
    return find_repeats(read(spark, sf_dir, "documents")).drop("spans")
