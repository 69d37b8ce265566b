"""Mix sources to target shares by repeating and leaving out whole documents.

Every document of a source should be taken ``target / size of the source``
times on average.  The whole part of that ratio is taken for certain; the rest
is a probability, settled by pivotal rounding: two documents trade probability,
weighed by their words, until one of them is certainly in or out.  A trade
leaves the expected number of words unchanged.  Documents are settled in blocks;
the one undecided document of each block goes on to the next level, where
blocks of those are settled, until one per source is left.  That one is rounded,
and the words that the source then has too many or too few are made up for by
putting smaller documents in or out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logalerts.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_ratio: float = 3.0, total_ratio: float = 1.0) -> DataFrame:
    """Words to take from each source: (source, source_size, n_docs, target).

    ``sizes`` has one row per document: source and size.  Sources in order of
    code points, null last, take the weights in turn.  They share
    ``total_ratio`` of all words by weight; no target exceeds ``max_ratio``
    times its source, and what is cut off is shared out again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))).withColumn(
        "_most", F.col("source_size") * float(max_ratio))
    # With sources ordered by how soon they are full, the level of the water is
    # found at the first source that it does not fill.
    full = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(total_ratio)
              - F.sum("_most").over(full) + F.col("_most"))
             / (F.sum("_weight").over(everything) - F.sum("_weight").over(full) + F.col("_weight")))
    levels = weighed.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") <= F.col("_most") / F.col("_weight"), F.col("_level")))
    return levels.withColumn("_water", open_level.over(everything)).select(
        "source", "source_size", "n_docs",
        F.least("_most", F.coalesce(F.col("_water") * F.col("_weight"), F.col("_most"))).alias("target"))


def settle(size: np.ndarray, p: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding of the probabilities ``p``; at most one of the results is neither 0 nor 1."""
    p, size, draws = p.tolist(), size.tolist(), draws.tolist()
    held = None
    for j, mine in enumerate(p):
        if mine <= 0 or mine >= 1:
            continue
        if held is None:
            held = j
            continue
        a, b, q = size[held], size[j], p[held]
        gain, loss = min((1 - q) * a, mine * b), min(q * a, (1 - mine) * b)
        moved = gain if draws[j] * (gain + loss) < loss else -loss
        q, mine = q + moved / a, mine - moved / b
        q, mine = (0.0 if x < 1e-12 else 1.0 if x > 1 - 1e-12 else x for x in (q, mine))
        p[held], p[j] = q, mine
        held = held if 0 < q < 1 else j if 0 < mine < 1 else None
    return np.array(p)


def balance(size: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``after``, whole numbers, with documents put in or out so that the words come as near as before to the expected ones.

    From the largest to the smallest, a document changes sides if that brings the
    sum nearer; then two change places if that does.  Those that were certain
    before stay as they are.
    """
    after, open_ = after.copy(), np.flatnonzero((before > 0) & (before < 1))
    open_ = open_[np.argsort(-size[open_], kind="stable")]
    surplus = float((size * (after - before)).sum())
    for i in open_:
        change = size[i] * (1 - 2 * after[i])
        if abs(surplus + change) < abs(surplus):
            surplus, after[i] = surplus + change, 1 - after[i]
    inside, outside = open_[after[open_] == 1], open_[after[open_] == 0][::-1]
    if len(inside) and len(outside):
        # For each document that is in, the ones outside that are next to the size wanted instead.
        at = np.searchsorted(size[outside], size[inside] - surplus)
        pairs = np.stack([np.tile(inside, 2), outside[np.clip(np.concatenate([at - 1, at]), 0, len(outside) - 1)]])
        left = np.abs(surplus - size[pairs[0]] + size[pairs[1]])
        if left.min() < abs(surplus):
            after[pairs[:, left.argmin()]] = 0, 1
    return after


def _settle_block(level: int, last: bool):
    def run(table: pa.Table) -> pa.Table:
        size = table["size"].to_numpy().astype(float)
        order = np.lexsort((table["_order"].to_numpy(), -size))
        rng = np.random.default_rng([level, int(table["_block"][0].as_py()), len(size), int(size.sum())])
        p = np.empty(len(size))
        p[order] = settle(size[order], table["_p"].to_numpy()[order], rng.random(len(size)))
        if last:
            p = balance(size, table["_p"].to_numpy(), np.floor(p + 0.5))
        return table.set_column(table.schema.get_field_index("_p"), "_p", pa.array(p))
    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_ratio: float = 3.0,
                total_ratio: float = 1.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often to take each document: one row (doc_id, nth, source, size, source_size, target, copies) each.

    ``size`` counts the text's words, 0 for null.  A document without words is
    never taken.  ``copies`` never exceeds ``max_ratio`` rounded up.  Rows that
    repeat a doc_id are documents of their own, told apart by ``nth`` (from 1,
    by text and source).  Equal input gives equal results.  An empty table gives no rows.
    """
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "source"))
    sized = stage_table(docs.select("doc_id", "source", "text").select(
        "doc_id", "source", F.row_number().over(same_id).alias("nth"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = stage_table(source_targets(sized, weights, max_ratio, total_ratio), "mix-targets")
    ratio = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_ratio))))
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "nth", "d.source", "size", "source_size", "target", "n_docs",
                    F.coalesce(ratio, F.lit(0.0)).alias("_ratio"))
            .withColumn("_whole", F.floor("_ratio")).withColumn("_p", F.col("_ratio") - F.col("_whole"))
            .withColumn("_order", F.xxhash64("doc_id", "nth")).drop("_ratio"))
    blocks = F.ceil(F.col("n_docs") / block_rows)
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    n_blocks, level, settled = -(-most // block_rows), 0, None
    while True:
        last = n_blocks <= 1
        block = F.pmod(F.xxhash64("doc_id", "nth", F.lit(level)), F.greatest(blocks, F.lit(1)))
        rows = rows.withColumn("_block", F.lit(0).cast("long") if last else block)
        done = rows.groupBy("source", "_block").applyInArrow(_settle_block(level, last), rows.schema)
        if last:
            settled = done if settled is None else settled.unionByName(done)
            break
        done = stage_table(done, "mix-level")
        undecided = (F.col("_p") > 0) & (F.col("_p") < 1)
        settled = done.filter(~undecided) if settled is None else settled.unionByName(done.filter(~undecided))
        rows, level = done.filter(undecided), level + 1
        blocks, n_blocks = F.ceil(blocks / block_rows), -(-n_blocks // block_rows)
    return settled.select("doc_id", "nth", "source", "size", "source_size", "target",
                          (F.col("_whole") + F.col("_p")).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    counts = mix_sources(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"), F.col("copies").alias("_copies"))
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "source"))
    return (docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.row_number().over(same_id).alias("_nth_own"))
            .join(counts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_nth_own") == F.col("_nth")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("row.*"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each document, with its source's target."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
