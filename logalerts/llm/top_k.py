"""Exact nearest vectors by inner product, found through histograms of the scores.

Queries and candidates are cut into blocks of bounded size, and each pair of
blocks is scored as one matrix product.  No scores leave a task: each pass
counts them in bins and narrows, for every query, the range that holds its
k-th best score.  When that score is known, a last pass returns what reaches it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logalerts.session import stage_table

BINS = 1024
QUERY_BLOCK = 1_000
CANDIDATE_BLOCK = 5_000


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pair_scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Inner products of whole numbers; exact, in floating point only where that is."""
    q, c = _matrix(queries, "_vector"), _matrix(candidates, "_vector")
    exact = float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2**53
    found = (q @ c.T).astype(np.int64) if exact else q.astype(np.int64) @ c.astype(np.int64).T
    return found


def _own(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    return queries["_id"].to_numpy()[:, None] == candidates["_id"].to_numpy()[None, :]


def _histogram(k: int, span: int, width: int):
    """Bin counts of the scores in each query's range, from the top down to where k are reached here.

    No lower bin can hold the k-th best of all candidates.
    """
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = ([], [], [])
        if len(queries) and len(candidates):
            score, ids = _pair_scores(queries, candidates), queries["_id"].to_numpy()
            score -= queries["_low"].to_numpy()[:, None]
            # Scores above the range were counted in an earlier pass.
            keep = (score >= 0) & (score < span) & ~_own(queries, candidates)
            bins = score // width
            at = (np.arange(len(ids))[:, None] * BINS + bins)[keep]
            counts = np.bincount(at, minlength=len(ids) * BINS).reshape(len(ids), BINS)[:, ::-1]
            before = np.cumsum(counts, axis=1) - counts
            row, column = np.nonzero((counts > 0) & (before < k))
            out = (ids[row], BINS - 1 - column, counts[row, column])
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["_id", "_bin", "_n"])
    return run


def _reaching(k: int):
    """Candidates that reach each query's k-th best score, the k first of this block by score and id."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = ([], [], [])
        if len(queries) and len(candidates):
            score, own = _pair_scores(queries, candidates), _own(queries, candidates)
            row, column = np.nonzero((score >= queries["_low"].to_numpy()[:, None]) & ~own)
            ids, score = candidates["_id"].to_numpy()[column], score[row, column]
            order = np.lexsort((ids, -score, row))
            row, ids, score = row[order], ids[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            out = (queries["_id"].to_numpy()[row[keep]], ids[keep], score[keep])
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["query_id", "_id", "score"])
    return run


def _dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """Each row in its own block, once for every block of the other side."""
    return (rows.withColumn(own, F.pmod(F.xxhash64("_id", "_vector"), F.lit(n_own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; shorter ones than the longest are filled up with zeros.  A
    candidate with the query's id is left out.  Rows without an id or whose
    vector is null or holds a null, NaN or infinite component take no part.
    With fewer than k candidates, all are returned.  An id that repeats among
    the candidates is returned once for each row.  Empty tables give no rows.
    """
    finite = ~F.exists("_vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = [t.select(F.col("vec_id").cast("long").alias("_id"), F.col("vector").alias("_vector"))
              .filter(F.col("_id").isNotNull() & F.col("_vector").isNotNull() & finite) for t in (queries, candidates)]
    length = max(1, usable[0].unionAll(usable[1]).agg(F.max(F.size("_vector"))).first()[0] or 0)
    filled = F.concat("_vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("_vector")))
    asked, found = (stage_table(t.withColumn("_vector", filled), "vectors") for t in usable)
    asked = asked.dropDuplicates(["_id"])
    norm = F.max(F.sqrt(F.aggregate("_vector", F.lit(0.0), lambda a, x: a + x * x)))
    (n_asked, asked_norm), (n_found, found_norm) = (t.agg(F.count("*"), norm).first() for t in (asked, found))
    n_q, n_c = max(1, -(-n_asked // QUERY_BLOCK)), max(1, -(-n_found // CANDIDATE_BLOCK))
    reach = int((asked_norm or 0) * (found_norm or 0)) + 2
    blocks = _dealt(found, "_c", n_c, "_q", n_q).groupBy("_q", "_c")
    down = Window.partitionBy("_id").orderBy(F.col("_bin").desc())
    width = 2 * reach
    asked = asked.withColumns({"_low": F.lit(-reach).cast("long"), "_above": F.lit(0).cast("long")})
    while width > 1:
        # The k-th best score lies in _low .. _low + span, with _above better ones beyond.
        span, width = width, -(-width // BINS)
        counted = (_dealt(asked, "_q", n_q, "_c", n_c).groupBy("_q", "_c").cogroup(blocks)
                   .applyInArrow(_histogram(k, span, width), "_id long, _bin long, _n long")
                   .groupBy("_id", "_bin").agg(F.sum("_n").alias("_n"))
                   .withColumn("_sum", F.sum("_n").over(down)))
        reached = (counted.join(asked.select("_id", "_above"), "_id")
                   .withColumn("_left", F.col("_above") + F.col("_sum") - F.col("_n"))
                   # With fewer than k candidates in all, the lowest filled bin.
                   .filter(F.col("_left") < k).groupBy(F.col("_id").alias("_query"))
                   .agg(F.min("_bin").alias("_bin"), F.max("_left").alias("_left")))
        asked = stage_table(asked.join(reached, F.col("_id") == F.col("_query")).select(
            "_id", "_vector", (F.col("_low") + F.col("_bin") * width).alias("_low"),
            F.col("_left").alias("_above")), "top-k-ranges")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "_id")
    return (_dealt(asked, "_q", n_q, "_c", n_c).groupBy("_q", "_c").cogroup(blocks)
            .applyInArrow(_reaching(k), "query_id long, _id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias("vec_id"), "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding, on components in steps of 1/256."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
