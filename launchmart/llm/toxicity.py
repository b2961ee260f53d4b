"""Scoring documents for toxicity by their nearest labelled examples.

A bounded number of labelled documents (``most``) are the examples. Terms whose
presence depends on the label by a chi-squared test span the space, all of them.
How strict the test is, a fifth of the examples decides, scored by the others.
Document frequencies are counted over the whole corpus. Every
document is compared with the examples by exact TF-IDF cosine. The examples'
inverted index is cut into blocks that know the largest weight of each term, so
blocks that cannot hold one of the nearest examples are skipped without changing
the result. The neighbours vote with a weight that grows as their distance falls,
smoothed by the share of toxic documents among all examples; their ids are the
evidence.

Documents without any of the terms, null and empty texts included, have no
neighbours and get the toxic share of the examples that have none of the terms
either. Without examples every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.labels import fold, labelled_sample
from launchmart.llm.tables import read, stored
from launchmart.llm.words import LOWER, MARKS, Substrings, slices, spans, utf8

MOST_LABELLED = 20_000
#: Least values of the chi-squared test to choose from.
CHI_SQUARED = (10.8, 20.0, 40.0)
NEIGHBOURS = 15
BLOCK = 64
#: Blocks that are scored before the others are ruled out.
FIRST_BLOCKS = 4


def terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs and their counts; terms are word hashes, or places in ``known`` and then only those."""
    data, edges = utf8(texts)
    row, begin, end = spans(data, edges, MARKS)
    word = Substrings(LOWER[data])(begin, end)
    if known is not None:
        at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
        hit = known[at] == word if len(known) else np.zeros(len(word), dtype=bool)
        row, word = row[hit], at[hit].astype(np.uint64)
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])]) if len(row) else np.zeros(0, dtype=np.int64)
    return row[first], word[first], np.diff(np.r_[first, len(row)])


class Examples:
    """Exact nearest neighbours by cosine among a bounded number of sparse vectors."""

    def __init__(self, ids: list, labels: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray):
        weight = (1 + np.log(count)) * idf[term]
        norm = np.sqrt(np.bincount(row, weight**2, len(labels)))
        self.idf, empty = idf, norm == 0
        self.base = float(labels[empty].mean()) if empty.any() else float(labels.mean()) if len(labels) else 0.0
        self.share = float(labels.mean()) if len(labels) else 0.0
        # Examples with the same leading term stand together, which sharpens the blocks' bounds.
        top = np.full(len(labels), -1)
        order = np.argsort(weight, kind="stable")
        top[row[order]] = term[order]
        rank = np.argsort(np.where(empty, len(idf), top), kind="stable")
        kept = rank[: int((~empty).sum())]
        place = np.full(len(labels), -1)
        place[kept] = np.arange(len(kept))
        order = np.argsort(place[row], kind="stable")
        self.term, self.weight = term[order], (weight / norm[row])[order]
        self.edges = np.searchsorted(place[row][order], np.arange(len(kept) + 1))
        self.ids, self.labels = np.array(ids, dtype=object)[kept], labels[kept]
        self.most = np.zeros((-(-len(kept) // BLOCK), len(idf)))
        self.place = place[row][order]
        np.maximum.at(self.most, (self.place // BLOCK, self.term), self.weight)
        # The same entries by term: each term's list of examples.
        order = np.argsort(self.term, kind="stable")
        self.listed, self.listed_weight = self.place[order], self.weight[order]
        self.lists = np.searchsorted(self.term[order], np.arange(len(idf) + 1))

    def nearest(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first, ties by place.

        The blocks with the highest bounds are scored first. Their ``k``-th best cosine
        rules out most others, and what is left is scored at once from the terms' lists.
        """
        query = np.zeros(len(self.idf))
        query[term] = (1 + np.log(count)) * self.idf[term]
        query /= np.linalg.norm(query)
        bound = self.most[:, term] @ query[term]
        first = np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]
        cosine = np.zeros(len(self.labels))
        for block in first[bound[first] > 0]:
            rows = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.labels)))
            part = slice(self.edges[rows[0]], self.edges[rows[-1] + 1])
            cosine[rows] = np.add.reduceat(self.weight[part] * query[self.term[part]], self.edges[rows] - self.edges[rows[0]])
        found = np.flatnonzero(cosine)
        least = np.partition(cosine[found], -k)[-k] - 1e-12 if len(found) >= k else 0.0
        rest = (bound > 0) & (bound >= least)
        rest[first] = False
        if rest.any():
            size = self.lists[term + 1] - self.lists[term]
            at = np.arange(size.sum()) + np.repeat(self.lists[term] - np.cumsum(size) + size, size)
            cosine = np.bincount(self.listed[at], self.listed_weight[at] * np.repeat(query[term], size), len(self.labels))
            found = np.flatnonzero(cosine >= least) if least > 0 else np.flatnonzero(cosine)
        best = found[np.lexsort((found, -cosine[found].round(12)))[:k]]
        return best, cosine[best]

    def vote(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[float, list]:
        if not len(term) or not len(self.labels):
            return self.base, []
        found, cosine = self.nearest(term, count, k)
        if not len(found):
            return self.base, []
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        return float((weight @ self.labels[found] + self.share) / (weight.sum() + 1)), list(self.ids[found])


def best_significance(sample: DataFrame, neighbours: int) -> float:
    """The value of CHI_SQUARED with the fewest errors on a fifth of the examples, scored by the others; of equal ones the least."""
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    tried, others = sample.where(part == 0), sample.where(part != 0)

    def errors(significance: float) -> int:
        scores = score_toxicity(tried, others, neighbours=neighbours, significance=significance)
        return scores.join(tried.select("doc_id", "label"), "doc_id").where((F.col("score") >= 0.5) != (F.col("label") == 1)).count()

    return min(CHI_SQUARED, key=errors)


def score_toxicity(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text", neighbours: int = NEIGHBOURS, significance: float | None = None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of every document.

    ``sample`` (doc_id, text, label) must be bounded: its examples are held by
    every task. Without a ``significance``, the least value of the chi-squared test
    for a term, the examples choose it.
    """
    # Copies are one piece of evidence: counted apart, they would tie all their words to their label.
    once = sample.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    sample = stored(once.select("doc_id", "text", "label"), "toxicity-examples")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            row, word, _ = terms(part.column(0))
            label = part.column(1).to_numpy()[row]
            word, at = np.unique(word, return_inverse=True)
            n, toxic = np.bincount(at, minlength=len(word)), np.bincount(at, label, len(word))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), pa.array(toxic.astype(np.int64))], ["term", "n", "toxic"])

    size = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if significance is None:
        significance = best_significance(sample, neighbours) if 0 < size["toxic"] < size["n"] else CHI_SQUARED[0]
    a, n, t, every = F.col("toxic").cast("double"), F.col("n").cast("double"), float(size["toxic"]), float(size["n"])
    chi = every * F.pow(a * every - n * t, 2) / (n * (every - n) * F.lit(t) * F.lit(every - t))
    counted = sample.select("text", "label").mapInArrow(presence, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    telling = counted.where((F.col("n") > 2) & (F.col("n") < every)).withColumn("chi", chi).where(F.col("chi") >= significance) if 0 < t < every else counted.limit(0).withColumn("chi", F.lit(0.0))
    known = np.sort(np.array([r["term"] for r in telling.select("term").collect()], dtype=np.int64).view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(known), dtype=np.int64), 0
        for part in slices(batches, 0):
            total += np.bincount(terms(part.column(0), known)[1].astype(np.int64), minlength=len(known))
            rows += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))), pa.array(np.r_[rows, total])], ["at", "n"])

    counts = dict(docs.select(F.col(text_col)).mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n")).collect())
    idf = np.log((1 + counts.get(-1, 0)) / (1 + np.array([counts.get(i, 0) for i in range(len(known))], dtype=float))) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            row, term, count = terms(part.column(1), known)
            cuts = np.searchsorted(row, np.arange(1, part.num_rows))
            lists = [pa.array(np.split(x.astype(np.int64), cuts), pa.list_(pa.int64())) for x in (term, count)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *lists], ["doc_id", "label", "term", "count"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = sample.mapInArrow(vectors, f"doc_id {kind}, label int, term array<long>, count array<long>").orderBy("doc_id", "label").toPandas()
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows["term"]]).astype(np.int64)
    flat = [np.concatenate([np.zeros(0, dtype=np.int64), *rows[c]]).astype(np.int64) for c in ("term", "count")]
    examples = docs.sparkSession.sparkContext.broadcast(Examples(list(rows["doc_id"]), rows["label"].to_numpy(dtype=float), row, *flat, idf))
    known_terms = docs.sparkSession.sparkContext.broadcast(known)
    id_type = sample.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            row, term, count = terms(part.column(1), known_terms.value)
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            votes = [examples.value.vote(term[a:b].astype(np.int64), count[a:b], neighbours) for a, b in zip(cuts, cuts[1:])]
            ids = pa.array([v[1] for v in votes], pa.list_(part.schema.field(0).type))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([v[0] for v in votes], pa.float64()), ids], ["doc_id", "score", "evidence"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"doc_id {kind}, score double, evidence array<{id_type.simpleString()}>")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with evidence; a fifth of the ids is held out of the examples to measure it."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    sample = labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "toxic", MOST_LABELLED)
    scores = score_toxicity(docs, sample)
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
