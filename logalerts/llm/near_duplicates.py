"""Link documents that share most of their word 5-grams, exactly and without comparing all pairs.

A document's shingles are dealt into buckets by hash, one or two to a bucket,
and the hashes in a bucket are XORed: the parity sketch.  A shingle that only one
of two documents has changes one bucket, so the number of buckets that differ is
a lower bound of the sets' difference, and similar documents must agree in a known
number of filled buckets.  A document that agrees with others in fewer is similar
to none; a passage that many documents share is not enough.  The rest are compared
by all their shingles, first with the document that they agree with most, then with
any other that they meet and that is in another group so far.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.llm import wordhash
from logalerts.llm.components import components
from logalerts.session import new_run_dir, stage_table

WORDS = 5
SIMILAR_PCT = 75
#: Shingles from which on they share buckets; below, each has its own.
MIN_BUCKETED = 64
#: Text that one group of bucket values comes from.
GROUP_BYTES = 12 << 20
#: Documents whose bucket values are held at once; 16 bits number them.
PART_ROWS = 2_500
#: Lowest values of a document by which its likeliest partner is guessed.
GUESS_VALUES = 32
#: Bits of the small parity sketch that sorts out pairs before their sets are compared.
SKETCH_BITS = 1024
#: Documents with one value that are compared in one task; more are dealt into blocks.
BLOCK_DOCS = 4_000
#: Bits of the filter that tells which documents have met others.
MET_BITS = 26

_U = np.uint64
#: A document of a part, and how many values it shares with any similar one at least.
_MEMBER = np.dtype([("doc_id", np.int64), ("shared", np.int64)])
_STEP = np.array([pow(0xBF58476D1CE4E5B9, k, 2**64) for k in range(WORDS)], np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different runs of five words, A-Z lower-cased.

    A shorter text is one run; one without words has none.
    """
    for _, data, offsets in wordhash.text_blocks(texts):
        starts, ends, first = wordhash.word_spans(data, offsets)
        words = wordhash.hash_spans(data, starts, ends, wordhash.BYTE_HASH_LOWER)
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            runs += words[k:k + len(runs)] * _STEP[k]
        runs = wordhash.mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            elif b > a:
                whole = (words[a:b] * _STEP[:b - a]).sum(keepdims=True)
                yield wordhash.mix(whole + _U(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _written(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: enough to compare two documents with each other."""
    return (shingles >> _U(32)).astype(np.uint32).tobytes() + (shingles >> _U(24)).astype(np.uint8).tobytes()


def _read(written: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(written.as_buffer(), np.uint8)
    size = len(data) // 5
    return data[:4 * size].view(np.uint32).astype(np.uint64) << _U(8) | data[4 * size:]


def _level(size: int) -> int:
    """Bits that number the buckets of sets of this size; 0 where each shingle has its own."""
    return size.bit_length() - 1 if size >= MIN_BUCKETED else 0


def _parities(shingles: np.ndarray, level: int) -> np.ndarray:
    if not level:
        return wordhash.mix(shingles)
    bucket = shingles >> _U(64 - level)
    at = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    parity = np.bitwise_xor.reduceat(shingles, at)
    return wordhash.mix(parity + (bucket[at] << _U(6)) + _U(level))


def bucket_values(shingles: np.ndarray, similar_pct: int) -> tuple[np.ndarray, int]:
    """Values of a set's filled buckets, and how many of them any similar set has at least.

    Sets of up to twice the size use the same number of buckets; a set whose larger
    partners use more has values for both.
    """
    size = len(shingles)
    if not size:
        return shingles, 1
    largest = size * 100 // similar_pct
    found, shared = {}, []
    for level in {_level(size), _level(largest)}:
        partner = min(largest, (2 << level) - 1) if level else largest
        differ = (100 - similar_pct) * (size + partner) // (100 + similar_pct)
        found[level] = _parities(shingles, level)
        shared.append(len(found[level]) - differ)
    if min(shared) < 1:
        # Too few filled buckets to promise one in common: add the shingles themselves.
        found[0] = _parities(shingles, 0)
    return np.concatenate(list(found.values())), max(1, min(shared))


def _by_group(groups: int, values: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Bucket values and what belongs to them, packed into one row for each group.

    Groups hold some million values, so 32 bits tell most apart; the few that do
    not bring documents together that are compared in vain.
    """
    group = (values % _U(groups)).astype(np.int64)
    values = (values >> _U(32)).astype(np.uint32)
    order = np.argsort(group, kind="stable")
    group = group[order]
    at, n = _runs(group)
    return pa.RecordBatch.from_arrays([pa.array(group[at]), *(
        pa.array([x[a:b].tobytes() for a, b in zip(at, at + n)], pa.binary()) for x in (c[order] for c in (values, *columns)))],
        names=["group", "values", "docs", "more"][:2 + len(columns)])


def _parts(batches: Iterable[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, without empty ones."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _unpacked(table: pa.Table, kind) -> list[np.ndarray]:
    """Values, documents and the third column of a group, in order of values, without values that occur once."""
    columns = [np.frombuffer(b"".join(x.as_buffer() for x in table[c]), t) for c, t in (("values", np.uint32), ("docs", np.int64), ("more", kind))]
    order = np.argsort(columns[0])
    _, n = _runs(columns[0][order])
    order = order[np.repeat(n > 1, n)]
    return [c[order] for c in columns]


def _text_values(groups: int, similar_pct: int):
    """Values by group and part: a part's documents go by their number in it, and its first row says which they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(_parts(batches)):
            found = [bucket_values(s, similar_pct) for s in shingle_sets(batch.column("text"))]
            members = np.zeros(len(found), _MEMBER)
            members["doc_id"], members["shared"] = batch.column("doc_id").to_numpy(), [s for _, s in found]
            packed = _by_group(groups, np.concatenate([v for v, _ in found]),
                               np.repeat(np.arange(len(found), dtype=np.uint16), [len(v) for v, _ in found]))
            rows = packed.num_rows
            yield pa.RecordBatch.from_arrays(
                [*packed.columns, pa.array([task << 32 | number] * rows, pa.int64()), pa.array([members.tobytes(), *[b""] * (rows - 1)][:rows], pa.binary())],
                names=["group", "values", "docs", "part", "members"])
    return run


def _set_values(groups: int, similar_pct: int, most: int | None = None):
    """The lowest values of each set: so many that similar sets have one of them in common, or ``most``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [np.sort(values)[:len(values) - shared + 1][:most] for values, shared in (
                bucket_values(_read(s) << _U(24), similar_pct) for s in batch.column("shingles"))]
            n = [len(v) for v in found]
            yield _by_group(groups, np.concatenate(found), *(np.repeat(batch.column(c).to_numpy(), n) for c in ("doc_id", "component")))
    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values."""
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return at, np.diff(np.append(at, len(values)))


def _meeting_counts(table: pa.Table) -> pa.Table:
    """(part, docs, n, members): for each part, how many of a document's values in this group others have too."""
    values, docs = (np.frombuffer(b"".join(x.as_buffer() for x in table[c]), t) for c, t in (("values", np.uint32), ("docs", np.uint16)))
    row = np.repeat(np.arange(table.num_rows), [len(x.as_buffer()) // 4 for x in table["values"]])
    order = np.argsort(values)
    _, n = _runs(values[order])
    met, n = np.unique((row << 16 | docs)[order[np.repeat(n > 1, n)]], return_counts=True)
    ends = np.searchsorted(met, np.arange(table.num_rows + 1) << 16).tolist()
    docs, n = ([x[a:b].tobytes() for a, b in zip(ends, ends[1:])] for x in (met.astype(np.uint16), n.astype(np.uint32)))
    return pa.table({"part": table["part"], "docs": pa.array(docs, pa.binary()), "n": pa.array(n, pa.binary()), "members": table["members"]})


def _often_met(table: pa.Table) -> pa.Table:
    """The documents of a part that have as many values in common with others as with a similar one."""
    members = np.frombuffer(b"".join(x.as_buffer() for x in table["members"]), _MEMBER)
    total = np.zeros(len(members), np.int64)
    for docs, n in zip(table["docs"], table["n"]):
        total[np.frombuffer(docs.as_buffer(), np.uint16)] += np.frombuffer(n.as_buffer(), np.uint32)
    return pa.table({"doc_id": members["doc_id"][total >= members["shared"]]})


def _first_met(table: pa.Table) -> pa.Table:
    """(a, b, n): how often b is the smallest document at a value that a has."""
    values, docs, _ = _unpacked(table, np.int64)
    at, n = _runs(values)
    first = np.repeat(np.minimum.reduceat(docs, at), n) if len(at) else docs
    pairs, n = np.unique(np.stack([docs, first], axis=1)[docs != first], axis=0, return_counts=True)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "n": n})


def _across(block_docs: int):
    """(value, doc_id, component, blocks) where documents of different components meet, and how many blocks they make."""
    def run(table: pa.Table) -> pa.Table:
        values, docs, part = _unpacked(table, np.int64)
        at, n = _runs(values)
        blocks = np.repeat(-(-n // block_docs), n)
        if len(at):
            mixed = np.repeat(np.minimum.reduceat(part, at) < np.maximum.reduceat(part, at), n)
            values, docs, part, blocks = values[mixed], docs[mixed], part[mixed], blocks[mixed]
        group = table["group"][0].as_py()
        return pa.table({"value": values.astype(np.int64) + (group << 32), "doc_id": docs, "component": part, "blocks": blocks})
    return run


def in_block_pairs(met: DataFrame, similar_pct: int) -> DataFrame:
    """``met`` with (pair, side): documents of a frequent value, once for each pair of blocks that they are compared in.

    Blocks are cut within bands of size.  Similar sets are in the same band or
    in neighbouring ones, so only those blocks are paired.  In a pair, documents
    of different sides are compared; side 2 is compared with all.  Values of one
    block have pair 0.
    """
    width = math.log(100 / similar_pct) + 1e-6
    band = F.floor(F.log(F.greatest("size", F.lit(1))) / width)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))

    def pair(low: Column, i: Column, high: Column, j: Column, side: Column) -> Column:
        return F.struct(F.xxhash64("value", low, i, high, j).alias("pair"), side.cast("int").alias("side"))

    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pairs = F.concat(
        F.transform(others, lambda j: pair(band, F.least(own, j), band, F.greatest(own, j),
                                           F.when(own == j, 2).when(own < j, 0).otherwise(1))),
        F.transform(others, lambda j: pair(band, own, band + 1, j, F.lit(0))),
        F.transform(others, lambda j: pair(band - 1, j, band, own, F.lit(1))))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("pair"), F.lit(2).alias("side")))
    return met.select("*", F.inline(F.when(F.col("blocks") > 1, pairs).otherwise(alone))).drop("blocks")


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each of ``bits`` slots, whether an odd number of shingles falls in it."""
    slots = (shingles % _U(bits)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=bits) & 1).tobytes()


def _wide_sketch(shingles: np.ndarray) -> bytes:
    """A sketch that grows with the set, by two to four bits a shingle: a fixed one fills up and tells long texts no longer apart."""
    return _sketch(shingles, max(64, 2 << len(shingles).bit_length()))


def _may_be_similar(x: pa.BinaryScalar, y: pa.BinaryScalar, sizes: int, similar_pct: int) -> bool:
    """False if the wide sketches of two sets, of so many shingles together, prove that they differ in too many."""
    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
    bits = min(len(x), len(y))
    # The halves of a sketch, XORed, are the sketch of half as many bits.
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, bits), axis=0) for v in (x, y))
    return (100 + similar_pct) * int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) <= (100 - similar_pct) * sizes


def met_sets(docs: DataFrame, met: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, size, sketch, wide, shingles) of the documents in ``met``, and of a few others.

    The filter has a fixed size.  It lets more documents through the more have
    met, never fewer.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MET_BITS))
    words = (met.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow())
    bits = np.zeros((1 << MET_BITS) // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((bits[slots // 64] >> (slots % 64)) & 1 == 1))
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sets = list(shingle_sets(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                     *(pa.array(map(f, sets), pa.binary()) for f in (_sketch, _wide_sketch, _written))],
                    names=["doc_id", "size", "sketch", "wide", "shingles"])

    # Bucketed by doc_id, the sets are shuffled once and not again for each join.
    name = f"shingles_{uuid.uuid4().hex}"
    (docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, size long, sketch binary, wide binary, shingles binary")
     .repartition(buckets, "doc_id").write.bucketBy(buckets, "doc_id")
     .option("path", new_run_dir(docs.sparkSession, "shingles")).saveAsTable(name))
    return docs.sparkSession.table(name)


def equal_sets(sets: DataFrame) -> DataFrame:
    """(a, b): b is the smallest document with the same set as a.  Documents of several texts have no part in it."""
    known = sets.groupBy("doc_id").agg(F.count("*").alias("texts"), F.max(F.when(F.col("size") > 0, F.md5("shingles"))).alias("same")).filter("texts = 1 AND same IS NOT NULL")
    first = known.groupBy("same").agg(F.min("doc_id").alias("b"))
    return known.join(first, "same").filter("doc_id > b").select(F.col("doc_id").alias("a"), "b")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similar_pct: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar: sorted out by their wide sketches, then compared in full."""
    def by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
            keep = [_may_be_similar(x, y, n, similar_pct) for x, y, n in zip(batch.column("of_a"), batch.column("of_b"), sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def in_full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = _read(x), _read(y)
                small, large = sorted((len(x), len(y)))
                both = 0
                if small and 100 * small >= similar_pct * large:
                    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                    both = int((y[at] == x).sum())
                keep.append(both > 0 and 100 * both >= similar_pct * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for column, test in (("wide", by_sketch), ("shingles", in_full)):
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col(column).alias(f"of_{end}")), end)
        pairs = pairs.mapInArrow(test, "a long, b long").distinct()
    return pairs


def _open_pairs(similar_pct: int):
    """Pairs of documents that meet, belong to different components so far, and may be similar by their sketches."""
    def run(table: pa.Table) -> pa.Table:
        value, docs, part, size, side = (table[c].to_numpy() for c in ("value", "doc_id", "component", "size", "side"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(value), -1)
        order = np.lexsort((docs, value))
        docs, part, size, side, sketch = docs[order], part[order], size[order], side[order], sketch[order]
        at, n = _runs(value[order])
        # How many follow each document in its run: step by step, each is held against the next one, the one after and so on.
        behind = np.repeat(at + n, n) - np.arange(len(docs)) - 1
        longest_first = np.argsort(-behind, kind="stable")
        reach = np.searchsorted(-behind[longest_first], -np.arange(1, behind.max(initial=0) + 1), side="right")
        out = [np.zeros((0, 2), np.int64)]
        for step, count in enumerate(reach.tolist(), 1):
            one = longest_first[:count]
            one = one[(part[one] != part[one + step]) & ((side[one] != side[one + step]) | (side[one] == 2))]
            small, large = (f(size[one], size[one + step]) for f in (np.minimum, np.maximum))
            alike = 100 * small >= similar_pct * large
            one, both = one[alike], (small + large)[alike]
            differ = np.bitwise_count(sketch[one] ^ sketch[one + step]).sum(axis=1, dtype=np.int64)
            one = one[(100 + similar_pct) * differ <= (100 - similar_pct) * both]
            out.append(np.stack([docs[one], docs[one + step]], axis=1))
        pairs = np.unique(np.concatenate(out), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def near_duplicates(docs: DataFrame, similar_pct: int = SIMILAR_PCT, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(doc_id, component_id) of every document that is linked with another.

    Two documents are linked when their sets' intersection is at least
    ``similar_pct`` percent of the union; a component is named by its smallest
    doc_id.  Documents without words are linked with nothing, and rows without a
    doc_id take no part.  Rows that repeat a doc_id are one document that is
    linked if any of its texts is.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    met = (docs.mapInArrow(_text_values(groups, similar_pct), "group long, values binary, docs binary, part long, members binary")
           .groupBy("group").applyInArrow(_meeting_counts, "part long, docs binary, n binary, members binary")
           .groupBy("part").applyInArrow(_often_met, "doc_id long"))
    packed = "group long, values binary, docs binary, more binary"
    sets = met_sets(docs, met, groups)
    # Of equal sets only the first is compared with others.
    copies = stage_table(equal_sets(sets), "copies")
    firsts = sets.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    # Most documents are similar to the first one that they meet, if to any: try that which they meet most.
    nearest = (firsts.withColumn("component", F.col("doc_id")).mapInArrow(_set_values(groups, similar_pct, GUESS_VALUES), packed)
               .groupBy("group").applyInArrow(_first_met, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
               .groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    links = stage_table(copies.unionByName(similar_pairs(nearest, sets, similar_pct)), "links")
    # Whoever meets across components is compared, so no link is lost.
    labelled = (firsts.join(_followed(_followed(links)), F.col("doc_id") == F.col("a"), "left")
                .select("doc_id", F.coalesce("b", "doc_id").alias("component"), "shingles"))
    rest = (labelled.mapInArrow(_set_values(groups, similar_pct), packed)
            .groupBy("group").applyInArrow(_across(block_docs), "value long, doc_id long, component long, blocks long")
            .join(sets.select(F.col("doc_id").alias("_doc_id"), "size", "sketch"), F.col("doc_id") == F.col("_doc_id"))
            .drop("_doc_id"))
    # A pair is found once in each of these groups, so they are larger than those above.
    found = (in_block_pairs(rest, similar_pct).withColumn("group", F.pmod("value", F.lit(groups // 2 + 1)))
             .groupBy("group", "pair").applyInArrow(_open_pairs(similar_pct), "a long, b long").distinct())
    return components(links.unionByName(similar_pairs(found, sets, similar_pct))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _followed(links: DataFrame) -> DataFrame:
    """Links (a, b), one for each a, led on to where b's own link points."""
    further = links.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    return links.join(further, F.col("b") == F.col("_a"), "left").select("a", F.coalesce("_b", "b").alias("b"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest doc_id.

    Rows that repeat a doc_id or have none are documents of their own.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        extra = near_duplicates(docs, **options).filter("doc_id <> component_id").select(F.col("doc_id").alias("_doc_id"))
        return (docs.select(F.struct(*docs.columns).alias("row"), "doc_id").join(extra, F.col("doc_id") == F.col("_doc_id"), "left_anti")
                .select("row.*"))
    # Written once, the rows keep their numbers.
    rows = stage_table(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", F.monotonically_increasing_id().alias("_row")), "numbered")
    groups = stage_table(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **options)
                         .withColumnRenamed("doc_id", "_member"), "groups")
    first = (groups.join(rows.select("_row", "doc_id"), F.col("_member") == F.col("_row")).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_first")))
    extra = groups.join(first, F.col("_member") == F.col("_first"), "left_anti").select("_member")
    return rows.join(extra, F.col("_row") == F.col("_member"), "left_anti").select("row.*")


def shingle_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(s) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_shingles"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to; alone, its own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicates(docs).withColumnRenamed("doc_id", "_doc_id")
    return (shingle_counts(docs).join(groups, F.col("doc_id") == F.col("_doc_id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
