"""Compress vectors to one byte for each part, by codebooks learned with ball k-means.

Each codebook entry is the centre of a ball that holds the parts assigned to it.  By the
triangle inequality a part can only be nearer to another entry if that one lies within
twice the part's distance from its own.  So parts in the stable core of a ball, nearer to
its centre than half the way to the next one, need no comparison.  Around it, rings tell
how many of the neighbouring entries the parts in them are compared with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.session import drop_staged, stage_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger whole numbers count as this one, so that squared distances stay exact.
LARGEST = 1 << 20
#: Vectors that are worked on at a time.
BLOCK_ROWS = 20_000

COLUMNS = ["row", "vector", "code", "error", "entry", "n", "sums"]


def ball_assign(x: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each row of ``x``, ties to the lower entry.

    ``own`` is an entry for each row to start from; the nearer it is, the fewer
    are compared.  All values are whole numbers, held exactly.
    """
    between = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    order = np.argsort(between, axis=1, kind="stable")
    best, error = own.copy(), ((x - entries[own]) ** 2).sum(axis=1)
    # An entry that is as near lies at most twice as far from the own one.
    ball = np.argsort(own, kind="stable")
    starts = np.searchsorted(own[ball], np.arange(len(entries) + 1))
    norm = (entries**2).sum(axis=1)
    for centre in np.flatnonzero(np.diff(starts)):
        rows = ball[starts[centre]:starts[centre + 1]]
        near = np.searchsorted(between[centre][order[centre]], 4 * error[rows], side="right")
        ring, most = near > 1, 1
        while ring.any():
            # Rings of up to 4, 16, 64 and all neighbours.
            most = min(4 * most, len(entries))
            inside = rows[ring & (near <= most)]
            ring &= near > most
            if len(inside):
                chosen = np.sort(order[centre, :most])
                distance = norm[chosen] - 2 * (x[inside] @ entries[chosen].T)
                first = distance.argmin(axis=1)
                best[inside] = chosen[first]
                error[inside] = distance[np.arange(len(inside)), first] + (x[inside] ** 2).sum(axis=1)
    return best, error


def _assigned(books: np.ndarray):
    """Adds to each vector the entries nearest to its parts; then come each entry's number of parts in this task, and their sums."""
    parts, entries, width = books.shape
    exact = books.astype(float)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, schema = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64), None
        for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            x = batch.column("vector").flatten().to_numpy().reshape(-1, parts, width).astype(float)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).copy()
            total = np.zeros(len(x))
            for p in range(parts):
                part = x[:, p]
                best, error = ball_assign(part, exact[p], codes[:, p].astype(np.int64))
                codes[:, p], total = best, total + error
                order = np.argsort(best, kind="stable")
                used, at = np.unique(best[order], return_index=True)
                sums[p, used] += np.add.reduceat(part[order].astype(np.int64), at, axis=0)
                counts[p] += np.bincount(best, minlength=entries)
            schema = batch.schema
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vector"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(total.astype(np.int64)),
                 pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.int64()), pa.nulls(len(x), pa.list_(pa.int64()))], names=COLUMNS)
        if schema is not None:
            entry = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(len(entry), schema.field(c).type) for c in COLUMNS[:3]), pa.nulls(len(entry), pa.int64()),
                 pa.array(entry, pa.int32()), pa.array(counts.ravel()[entry]), pa.array(list(sums.reshape(-1, width)[entry]), pa.list_(pa.int64()))],
                names=COLUMNS)
    return run


def _updated(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The codebooks with every entry that has parts moved to their mean, rounded down."""
    found = (assigned.filter("entry IS NOT NULL").select("entry", "n", F.posexplode("sums").alias("at", "x")).groupBy("entry", "at")
             .agg(F.sum("x").alias("x"), F.sum("n").alias("n")).toArrow())  # at most one row for each number in the codebooks
    entry, at, x, n = (found[c].to_numpy() for c in ("entry", "at", "x", "n"))
    books = books.copy()
    books.reshape(-1, books.shape[2])[entry, at] = x // n
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code``, a byte for each part, and ``error``, the squared distance; and the codebooks (part, entry, place).

    ``vector`` holds whole numbers; the column is dropped.  Codebooks start as
    the parts of the ``entries`` (up to 256) vectors with the smallest vec_id,
    and are learned from all vectors in so many rounds.  Rows whose vector is
    null or has a null component are left out.  Vectors that are shorter than the
    longest one, or than a multiple of ``parts``, are filled up with zeros.  An empty table
    gives no rows and empty codebooks.
    """
    own = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    rows = vectors.filter("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    rows = stage_table(rows.select(F.struct(*own).alias("row"), filled.alias("vector"), F.lit(bytes(parts)).alias("code")), "vectors")
    first = rows.select("row.vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not len(first):
        return rows.select("row.*", "code", F.lit(0).cast("long").alias("error")), books
    schema = f"row {rows.schema['row'].dataType.simpleString()}, vector array<int>, code binary, error long, entry int, n long, sums array<long>"
    for i in range(rounds + 1):
        assigned = stage_table(rows.mapInArrow(_assigned(books), schema), "vector-codes")
        drop_staged(rows)
        rows = assigned.filter("entry IS NULL").select("row", "vector", "code", "error")
        rows.staged_at = assigned.staged_at
        if i < rounds:
            books = _updated(books, assigned)
    return rows.select("row.*", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each embedding in steps of 1/1024, its error, and the error of all with its label."""
    usable = F.expr("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(usable).select("vec_id", "label", whole.alias("vector"))
    codes, books = compress_vectors(vectors)
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
