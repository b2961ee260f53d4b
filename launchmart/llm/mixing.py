"""Mixing sources of documents to target weights.

Each source's documents are put in the order of a hash and laid end to end, and
that run of words is cut into blocks. A source whose target is ``t`` words of its
``n`` gives ``t // n`` whole passes and then its first ``t % n`` words, so its
share is exact and no document is used more than the allowed number of times.
The block draws of all sources are then dealt to output shards by a splitting
tree: at each node a multivariate hypergeometric draw says how many of every
source's blocks go left, so each shard is a random sample of the mix while the
totals stay exact. Inside a shard, rows are ordered by a hash.

Only one row per source and per shard reaches Spark's driver; the number of
sources and of shards is taken to be small, the number of documents is not.

Null texts have no words. Documents of a null source form a source of their own,
which comes last. Sources without words take part with a target of 0. Rows that
repeat are separate documents. An empty table gives an empty mix. Runs with the
same seed agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import SPACE, WORD, read, running, stored, words_in

WEIGHTS = (5.0, 2.0, 1.0)
ROWS_PER_BUCKET = 5000
#: A mix has this many shards, or more where they would exceed WORDS_PER_SHARD.
LEAST_SHARDS = 64
WORDS_PER_SHARD = 1 << 25


def targets(sizes: Sequence[float], weights: Sequence[float], share: float, repeat: float) -> np.ndarray:
    """Words wanted of each source: ``share`` of all words by weight, none above ``repeat`` times its size."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    out, limit = np.zeros(len(sizes)), repeat * sizes
    wanted, free = min(share * sizes.sum(), limit.sum()), np.ones(len(sizes), dtype=bool)
    while free.any():
        out[free] = (wanted - out[~free].sum()) * weights[free] / weights[free].sum()
        over = free & (out > limit)
        if not over.any():
            break
        out[over] = limit[over]
        free &= ~over
    return out


def deal_blocks(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) in each shard (columns), by recursive hypergeometric splits."""
    quotas = np.asarray(quotas, dtype=np.int64)
    if shards == 1:
        return quotas[:, None]
    left, total = shards // 2, int(quotas.sum())
    rng, rest, need = np.random.default_rng([seed, shards, total]), total, total * left // shards
    taken = np.zeros_like(quotas)
    for i, n in enumerate(quotas):
        rest -= int(n)
        taken[i] = rng.hypergeometric(int(n), rest, need) if need and n else 0
        need -= int(taken[i])
    return np.hstack([deal_blocks(taken, left, 2 * seed + 1), deal_blocks(quotas - taken, shards - left, 2 * seed + 2)])


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    repeat: float = 2.0,
    block_words: int = 8192,
    shards: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """One row per document with its ``draws``: for each use, the pass, shard, place in the shard and words taken.

    Sources in the order of their code points take the ``weights`` in turn,
    repeating. Every source gives one cut document at most; all others are
    taken whole or not at all in each pass. Without ``shards``, their number
    follows from the size of the mix.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words_in(F.col(text_col)).alias("size")), "mix-sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["n"] for r in totals], dtype=np.int64)
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], share, repeat)
    words = np.minimum(np.rint(wanted).astype(np.int64), np.floor(repeat * sizes).astype(np.int64))
    shards = shards or max(LEAST_SHARDS, -(-int(words.sum()) // WORDS_PER_SHARD))
    blocks = -(-sizes // block_words)
    passes = words // np.maximum(sizes, 1)
    rest = words - passes * sizes
    edges = np.cumsum(deal_blocks(passes * blocks + -(-rest // block_words), shards, seed), axis=1) if len(totals) else np.zeros((0, shards))
    at = {r["source"]: i for i, r in enumerate(totals)}
    buckets = max(1, sum(r["rows"] for r in totals) // ROWS_PER_BUCKET)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            src = np.array([at[None if pd.isna(s) else s] for s in rows["source"]], dtype=np.int64)
            size, start = rows["size"].to_numpy(), rows["start"].to_numpy()
            last = np.clip(rest[src] - start, 0, size) if len(src) else size
            found: list[list[dict]] = [[] for _ in range(len(rows))]
            for i, (s, n, begin, part, key) in enumerate(zip(src, size, start, last, rows["place"])):
                for k in range(passes[s] + 1):
                    if taken := int(n if k < passes[s] else part):
                        shard = int(np.searchsorted(edges[s], k * blocks[s] + begin // block_words, side="right"))
                        found[i].append({"pass": k, "shard": shard, "place": int(key), "words": taken})
            yield rows[["doc_id", "source", "size"]].assign(source_size=sizes[src], target=wanted[src], draws=found)

    laid = running(sized, "source", ["doc_id", "size"], F.col("size"), buckets, "start")
    kind = sized.schema["doc_id"].dataType.simpleString()
    return laid.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).mapInPandas(
        draw,
        f"doc_id {kind}, source string, size long, source_size long, target double, draws array<struct<pass:int,shard:int,place:long,words:long>>",
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each once per use, in shards and in mixed order within them.

    The one document per source that is cut keeps its first words. Rows with
    the same id must be the same document; unused documents and documents
    without words are left out.
    """
    plan = mix_sources(docs, id_col, text_col, source_col, **options)
    uses = plan.select(F.col("doc_id").alias("_mix_id"), F.col("size").alias("_mix_size"), F.explode("draws").alias("_mix_draw"))
    uses = uses.dropDuplicates(["_mix_id", "_mix_draw"])
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(f"{SPACE}*{WORD}"), F.lit(0)), 1, F.col("_mix_draw.words").cast("int")), "")
    text = F.when(F.col("_mix_draw.words") < F.col("_mix_size"), cut).otherwise(F.col(text_col))
    joined = docs.join(uses, F.col(id_col).eqNullSafe(F.col("_mix_id")))
    placed = joined.withColumn(text_col, text).repartition(F.col("_mix_draw.shard")).sortWithinPartitions("_mix_draw.shard", "_mix_draw.place", "_mix_draw.pass")
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, and the shard and place of each draw."""
    plan = mix_sources(read(spark, sf_dir, "documents"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")
