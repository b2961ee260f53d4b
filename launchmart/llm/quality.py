"""Scoring documents for quality with naive Bayes support vectors.

A document is the set of its n-grams: single words and pairs of words, and runs
of one to three word shapes (how a word begins and ends, its length, whether it
repeats the word before it). N-grams are hashed to a fixed number of features.
Each feature is scaled by the log ratio of its smoothed counts in the two
classes; a linear hinge-loss model on the scaled indicators is then fitted by
dual coordinate descent.

The model is fitted on a bounded number of labelled documents (``most``), which
Spark's driver can hold, and its weights are one number per feature. Every
document is scored on its whole text. Null and empty texts have no n-grams and
get the score of the bias alone. Without labels of both classes every score is
the share of label 1, or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.labels import fold, labelled_sample
from launchmart.llm.tables import read
from launchmart.llm.words import LOWER, Substrings, mix, slices, spans, utf8

FEATURES = 1 << 18
MOST_LABELLED = 8000
#: Classes of bytes that a word can begin and end with: other, lower, upper, digit, stop, mark, beyond ASCII.
KINDS = np.array([6 if c >= 0x80 else 1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit() else 4 if chr(c) in ".,;:!?" else 5 if chr(c) in "|#$%*<>{}[]=_~^@\\/" else 0 for c in range(256)], dtype=np.uint64)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, feature) pairs of a slice of texts, in order."""
    data, edges = utf8(texts)
    row, begin, end = spans(data, edges)
    if not len(row):
        return row, row
    word = Substrings(LOWER[data])(begin, end)
    again = np.r_[False, (word[1:] == word[:-1]) & (row[1:] == row[:-1])]
    shape = mix(KINDS[data[begin]] | KINDS[data[end - 1]] << np.uint64(4) | np.minimum(end - begin, 12).astype(np.uint64) // np.uint64(4) << np.uint64(8) | again.astype(np.uint64) << np.uint64(12))
    found = [(row, word), (row, shape)]
    for stream, most in ((word, 2), (shape, 3)):
        run = stream
        for n in range(1, most):
            run = mix(run[:-1] * np.uint64(3) + stream[n:])
            same = row[n:] == row[:-n]
            found.append((row[n:][same], run[same]))
    pairs = np.unique(np.concatenate([r * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for r, h in found]))
    return pairs // FEATURES, pairs % FEATURES


def fit(documents: list[np.ndarray], labels: np.ndarray, passes: int = 8, cost: float = 1.0, seed: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Log-count ratios, weights and bias from the features of labelled documents."""
    ratio, weights, sign = np.zeros(FEATURES), np.zeros(FEATURES), np.where(labels > 0, 1.0, -1.0)
    if len(set(sign)) < 2:
        share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
        return ratio, weights, float(np.log(share / (1 - share))) / 2
    counts = [1 + np.bincount(np.concatenate([d for d, s in zip(documents, sign) if s == k]), minlength=FEATURES) for k in (1, -1)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scaled = [ratio[d] / max(np.linalg.norm(ratio[d]), 1e-9) for d in documents]
    dual, bias, rng = np.zeros(len(sign)), 0.0, np.random.default_rng(seed)
    limit = cost * len(sign) / (2 * np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum()))
    for _ in range(passes):
        for i in rng.permutation(len(sign)):
            d, x = documents[i], scaled[i]
            slope = sign[i] * (weights[d] @ x + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), limit[i])
            if new != dual[i]:
                weights[d] += (change := (new - dual[i]) * sign[i]) * x
                bias += change
                dual[i] = new
    return ratio, weights, bias


def score_quality(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, learned from ``sample`` (text, label)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            row, feature = ngrams(part.column(0))
            sets = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, part.num_rows)))
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(sets, pa.list_(pa.int32()))], ["label", "features"])

    rows = sample.select("text", "label").mapInArrow(features, "label int, features array<int>").toArrow()
    sets = [np.asarray(x.values) for x in rows.column("features")] if rows.num_rows else []
    ratio, weights, bias = fit(sets, rows.column("label").to_numpy())
    worth, square = (ratio * weights).astype(np.float32), (ratio**2).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            row, feature = ngrams(part.column(1))
            total, norm = (np.bincount(row, w[feature], part.num_rows) for w in (worth, square))
            margin = total / np.sqrt(np.maximum(norm, 1e-18)) + bias
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-2 * np.clip(margin, -300, 300))))], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of the fit to measure it."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    sample = labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "quality", MOST_LABELLED)
    scores = score_quality(docs, sample)
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
