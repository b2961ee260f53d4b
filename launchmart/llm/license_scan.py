"""Licence notices in documents.

A document is read as one sequence of lower-case words, so line breaks, comment
marks and punctuation don't matter. Windows as long as a known notice are compared
with it by the Dice coefficient of their sets of word pairs, wherever the notice
stands in the text.

Few windows have to be compared. Two sets of ``a`` and ``b`` pairs can reach the
threshold ``t`` only if ``b * t / (2 - t) <= a <= b * (2 - t) / t``, and then share at
least ``b * t / (2 - t)`` pairs. So of any larger choice from the rest of a notice's
pairs one is in the window: its longest pairs, which are rare in other texts, serve as
anchors. A window is laid wherever an anchor occurs, so that the two fall together.
Other windows aren't tried; where the text around a notice repeats a word, one of them
may score slightly higher.

A notice must also name the licence's version: every number in it has to occur in the
window. Of windows that overlap, the one that shares the most pairs is reported, ties
by the higher coefficient, then by name.

Null and empty texts hold no notice, nor do texts of one word; of very long texts
only what surrounds an anchor is kept. Rows that repeat id and text give their notices
once; other texts under the same id are scanned on their own. An empty table gives an
empty result. Other columns are not read.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.llm.licence_texts import notices as known_notices
from launchmart.llm.tables import read

THRESHOLD = 0.8
WORDS = "[a-z0-9]+"


def words_of(text: str) -> list[str]:
    return re.findall(WORDS, text.lower())


def anchors_of(words: list[str], threshold: float) -> dict[str, list[int]]:
    """The pairs of a notice of which every window above the threshold holds one, each with its places."""
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
    missing = int(len(distinct) * (1 - threshold / (2 - threshold)) + 1e-9)
    return {p: [i for i, q in enumerate(pairs) if q == p] for p in distinct[: missing + 1]}


def word_pairs(words: Column) -> Column:
    """Every two neighbouring words, in order."""
    ahead = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    behind = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(behind, ahead, lambda a, b: F.concat_ws(" ", a, b))


def constant_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values that are part of the query."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def scan_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, list[str]] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per notice found: doc_id, place (its first word, from 0), license, dice and the notice's words."""
    spark = docs.sparkSession
    known = sorted({(name, " ".join(words_of(t))) for name, texts in (notices or known_notices()).items() for t in texts if len(words_of(t)) > 1})
    places: dict[str, list[tuple[int, int, int]]] = {}
    for number, (_, text) in enumerate(known):
        for pair, at in anchors_of(text.split(" "), threshold).items():
            places.setdefault(pair, []).extend((number, i, text.count(" ") + 1) for i in at)
    anchors = F.array(*[F.lit(p) for p in places]).cast("array<string>")

    # One expression over each text, so that every step is computed once and only for the texts that the last one left.
    words = F.transform(F.array(F.lower(F.col(text_col))), lambda t: F.regexp_extract_all(t, F.lit(WORDS), F.lit(0)))
    paired = F.transform(words, lambda w: F.struct(w.alias("words"), word_pairs(w).alias("pairs")))
    shared = F.transform(paired, lambda p: F.struct(p["words"], p["pairs"], F.array_intersect(p["pairs"], anchors).alias("anchors")))

    def around(p: Column) -> Column:
        """Each anchor in the text with the words on both sides that a notice around it can reach."""
        most = max((n for found in places.values() for _, _, n in found), default=1)
        hits = F.filter(F.transform(p["pairs"], lambda x, i: F.struct(x.alias("anchor"), i.alias("at"))), lambda h: F.array_contains(p["anchors"], h["anchor"]))
        first = lambda h: F.greatest(h["at"] - most, F.lit(0))
        return F.transform(hits, lambda h: F.struct(h["anchor"], h["at"], first(h).alias("first"), F.slice(p["words"], first(h) + 1, 2 * most).alias("near")))

    hits = F.flatten(F.transform(F.filter(shared, lambda p: F.size(p["anchors"]) > 0), around))
    found = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("body"), F.explode(hits).alias("hit")).select("doc_id", "body", "hit.*")

    listed = [{"anchor": pair, "number": number, "offset": offset, "length": length} for pair, at in places.items() for number, offset, length in at]
    where = constant_rows(spark, listed, "anchor:string,number:int,offset:int,length:int")
    texts = constant_rows(spark, [{"number": i, "license": name, "known": text} for i, (name, text) in enumerate(known)], "number:int,license:string,known:string")
    texts = texts.select("number", "license", F.array_distinct(word_pairs(F.split("known", " "))).alias("known"), F.regexp_extract_all("known", F.lit(r"\b\d+\b"), F.lit(0)).alias("numbers"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    end = F.col("at") - F.col("offset") + F.col("length")
    laid = found.join(F.broadcast(where), "anchor").select("doc_id", "body", "number", start.alias("place"), F.slice("near", start - F.col("first") + 1, end - start).alias("words"))
    compared = laid.join(F.broadcast(texts), "number").withColumn("pairs", F.array_distinct(word_pairs(F.col("words"))))
    reach = threshold / (2 - threshold)
    sized = compared.where(F.size("pairs").between(F.size("known") * reach, F.size("known") / reach) & (F.size(F.array_except("numbers", "words")) == 0))
    shares = sized.withColumn("shared", F.size(F.array_intersect("pairs", "known")))
    scored = shares.withColumn("dice", 2.0 * F.col("shared") / (F.size("pairs") + F.size("known"))).where(F.col("dice") >= threshold)
    return best_of_overlapping(scored.withColumn("end", F.col("place") + F.size("words")))


def best_of_overlapping(scored: DataFrame) -> DataFrame:
    """Of windows whose middle lies in an earlier one of their run, the best."""
    order = Window.partitionBy("doc_id", "body").orderBy("place", F.desc("end"), "license", F.desc("dice"))
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("place") + F.col("end")) / 2 >= reached, F.lit(True)).cast("long")
    runs = scored.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.row_number().over(Window.partitionBy("doc_id", "body", "run").orderBy(F.desc("shared"), F.desc("dice"), "license", "place"))
    best = runs.withColumn("rank", rank).where("rank = 1")
    return best.select("doc_id", "place", "license", "dice", F.array_join("words", " ").alias("notice"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_notices(read(spark, sf_dir, "documents"))
