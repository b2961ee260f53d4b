"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept: toxic documents go, then exact copies, then near copies; the sources are mixed
to their target weights, and the mix is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.exact_dedup import drop_copies
from launchmart.llm.labels import labelled_sample
from launchmart.llm.mixing import mixed_documents
from launchmart.llm.near_dedup import drop_near_copies
from launchmart.llm.packing import pack_documents
from launchmart.llm.tables import read, stored
from launchmart.llm.toxicity import MOST_LABELLED, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    sample = labelled_sample(docs, read(spark, sf_dir, "labels"), "toxic", MOST_LABELLED)
    toxic = score_toxicity(docs, sample).where("score >= 0.5").select(F.col("doc_id").alias("_toxic_id")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("_toxic_id"), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words and a similarity of 0.8."""
    return drop_near_copies(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the stored documents; each result is written and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
