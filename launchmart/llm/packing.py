"""Packing documents into token sequences of fixed length.

Documents become token ids followed by an end token; a document longer than one
sequence is cut so that all its pieces but the first are full. Only the histogram
of piece lengths, at most one row per length, is used to plan:

1. The configuration linear program asks how often each combination of lengths
   that fits one sequence should be used. Multiplicative weights solve it: each
   length has a price, a knapsack dynamic program finds the combination worth
   most, and the prices of the lengths that it covers fall.
2. The fractional solution is rounded down to whole sequences.
3. What is left is packed by combinations of the longest pieces that still fit,
   each used as often as its lengths last.

The plan's size depends on the number of lengths, not of documents. Spark numbers
the pieces of each length and looks up their sequence and place in the plan.

Null and empty texts are documents of the end token alone. Rows that repeat are
packed as often as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import read, running, stored

CAPACITY = 2048
END = 0
TOKENIZER = "byte_bpe_50k.json"
ROWS_PER_BUCKET = 5000
#: How the byte-level tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single spaces and single line ends between words.
_WS = "\t-\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN = re.compile(f"[{_WS}](?:[{_WS}]|\\Z)|(?![ \n])[{_WS}]")


class WordIds(dict):
    """Token ids of words as little-endian bytes, kept for reuse up to a number of words.

    A byte-level BPE tokenizer never merges across the start of a word, so a
    text's ids are those of its words joined. Keys are words as they follow a
    space; those that follow a line end begin with it. New words are encoded
    together: only the first token of a word starts with its space, which tells
    the words apart again. The ids equal those of the ``tokenizers`` library,
    whose vocabulary file is read, and which encodes texts that spell out a
    special token.
    """

    def __init__(self, path: str, most: int = 1_200_000):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, sorted(added))) or "(?!)")
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        shown = {split.pre_tokenize_str(chr(i))[0][0][-1]: chr(i).encode()[-1:] for i in range(0x80)}
        for i in range(0x80, 0x800):
            text, data = split.pre_tokenize_str(chr(i))[0][0], chr(i).encode()
            shown |= {c: data[k : k + 1] for k, c in enumerate(text)}
        rest = sorted(set(self.tokenizer.get_vocab()) - added, key=self.tokenizer.token_to_id)
        byte = lambda c: shown.get(c) or bytes([ord(c)])
        ranks = {b"".join(map(byte, t)): self.tokenizer.token_to_id(t) for t in rest}
        self.coding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[i for t, i in ranks.items() if t[:1] == b" "]] = True

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.coding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > self.most:
            self.clear()
        new = [w for w in words if w and w[0] != "\n"]
        ids = self.coding.encode_to_numpy("".join([f" {w}" for w in new]), disallowed_special=()).astype("<u4")
        edges, data = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)], ids.tobytes()
        self.update(zip(new, (data[a:b] for a, b in zip(edges, edges[1:]))))

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word if word[:1] == "\n" else f" {word}")
        return ids

    def of(self, texts: list[str]) -> list[bytes]:
        plain = [None if self.special.search(t) or UNEVEN.search(t) else t.replace("\n", " \n").split(" ") for t in texts]
        if new := {w for w in set().union(*(p[1:] for p in plain if p)) if w not in self}:
            self.learn(new)
        return [self.encode(t) if p is None else self.encode(p[0]) + b"".join(map(self.__getitem__, p[1:])) for t, p in zip(texts, plain)]


_cached: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """One row per piece of each document: number, start, length and the CRC-32 of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _cached:
            _cached[tokenizer] = WordIds(tokenizer)
        ids, last = _cached[tokenizer], np.array([end], dtype="<u4").tobytes()
        for batch in (b.slice(k, 512) for b in batches for k in range(0, b.num_rows, 512)):
            row, piece, start, length, crc = [], [], [], [], []
            for i, data in enumerate(ids.of([t or "" for t in batch.column(1).to_pylist()])):
                data += last
                n = len(data) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(data[4 * a : 4 * b]))
            columns = [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_combination(price: np.ndarray) -> dict[int, int]:
    """The lengths, with repeats, that fit a sequence and are worth most; ``price[n - 1]`` is that of length n."""
    capacity = len(price)
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = worth[room - 1 :: -1] + price[:room]
        choice[room] = k = int(options.argmax())
        worth[room] = options[k]
    found: dict[int, int] = defaultdict(int)
    room = capacity
    while room:
        if price[k := int(choice[room])] > 0:
            found[k + 1] += 1
        room -= k + 1
    return found


def plan_sequences(counts: np.ndarray, rounds: int = 500, step: float = 0.75, rate: float = 0.3, power: float = 1.1) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each, covering ``counts[n - 1]`` pieces of every length n.

    A length's price is its tokens times a weight that shrinks with the share of
    its pieces that is covered, and nothing once all are. Each round uses the best
    combination until ``step`` of the pieces of one of its lengths are covered.
    """
    capacity = len(counts)
    left, plan, tokens = counts.astype(np.int64).copy(), [], np.arange(1, capacity + 1)
    if left[capacity - 1]:
        plan.append(({capacity: 1}, int(left[capacity - 1])))
        left[capacity - 1] = 0
    wanted, covered = np.maximum(left, 1).astype(float), np.where(left > 0, 0.0, 1.0)
    uses: dict[tuple, float] = defaultdict(float)
    for _ in range(rounds):
        price = np.where(covered < 1 - 1e-9, tokens**power * np.exp(-rate * covered), 0.0)
        if not (found := best_combination(price)):
            break
        amount = min(min(step, 1 - covered[n - 1]) * wanted[n - 1] / k for n, k in found.items())
        uses[tuple(sorted(found.items()))] += amount
        for n, k in found.items():
            covered[n - 1] += k * amount / wanted[n - 1]
    for found, amount in uses.items():
        if times := int(amount + 1e-6):
            times = min(times, *(int(left[n - 1]) // k for n, k in found))
            plan.append((dict(found), times))
            for n, k in found:
                left[n - 1] -= k * times
    plan = [p for p in plan if p[1]]
    while left.any():
        found, room, longest = {}, capacity, capacity
        while (fits := np.flatnonzero(left[: min(room, longest)])).size:
            n = int(fits[-1]) + 1
            found[n] = min(room // n, int(left[n - 1]))
            room, longest = room - n * found[n], n - 1
        times = min(int(left[n - 1]) // k for n, k in found.items())
        plan.append((found, times))
        for n, k in found.items():
            left[n - 1] -= k * times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there, gapless from 0."""
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity, dtype=np.int64)
    for r in histogram:
        counts[r["length"] - 1] = r["count"]
    slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    first, used = 0, np.zeros(capacity, dtype=np.int64)
    for found, times in plan_sequences(counts):
        place = 0
        for n, k in sorted(found.items(), reverse=True):
            slots[n].append((int(used[n - 1]), k, first, place))
            used[n - 1] += k * times
            place += n * k
        first += times
    table = {n: np.array(rows, dtype=np.int64).T for n, rows in slots.items()}

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for n in np.unique(length):
                here = np.flatnonzero(length == n)
                begin, each, base, place = table[int(n)]
                at = np.searchsorted(begin, rank[here], side="right") - 1
                inside = rank[here] - begin[at]
                sequence[here], offset[here] = base[at] + inside // each[at], place[at] + inside % each[at] * n
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    buckets = max(1, int(counts.sum()) // ROWS_PER_BUCKET)
    ranked = running(pieces, "length", ["doc_id", "piece", "ids_crc32"], F.lit(1), buckets, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place_rows, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack them; ``tokenizer`` is a file, by default the one in the folder TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(stored(token_pieces(docs, path, id_col, text_col), "token-pieces"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_documents(read(spark, sf_dir, "documents"))
