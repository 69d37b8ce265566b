"""Link documents whose 64-bit fingerprints differ in few bits, exactly and without comparing all pairs.

A fingerprint has the bits that over half the hashes of a text's 4-word runs have.
Cut into more parts than bits may differ, two close fingerprints agree in some of the
parts, so only those that share a cell, the same values in the same parts, are compared.
Comparisons are bit-sliced: 64 pairs lie side by side in the bits of a word, one word for
each bit of the fingerprints, and their differences are added up by bitwise carry-save
counters.  Words are abandoned as soon as all of their pairs differ in too many bits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.llm.components import components
from logalerts.session import stage_table

WORDS = 4
SEED = 42
RADIUS = 4
#: How far apart in a sorted cell fingerprints are compared at first; larger cells are finished in blocks.
REACH = 256
#: Fingerprints of a large cell that are compared with as many others in one task.
BLOCK_ROWS = 4_096
#: Parts that the fingerprints of a cell agree in, of this many more than bits may differ.  For 4 bits, a cell
#: is half a fingerprint, which few of some billions share by chance.
SHARED = 4
#: Copies of each component label that hot fingerprints are dealt over.
SLICES = 8

_U = np.uint64
_FULL = _U(2**64 - 1)
#: A-Z lower-cased, and any white space as a space.
_PLAIN = bytes.maketrans(b"\t\n\x0b\f\r", b" " * 5).lower()
_SPACES = re.compile(rb"  +")
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """Majority of the XXH64 hashes of all runs of ``words`` words, A-Z lower-cased, joined by spaces.

    A shorter text is one run; one without words, or none, has fingerprint 0.
    """
    data = _SPACES.sub(b" ", (text or "").encode().translate(_PLAIN)).strip()
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(data))[min(words, len(starts)) - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), _CHUNK):
        runs = zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are those of a signed number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """Sixty-four rows of words: word w of row k holds bit k of values 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _lanes(flags: np.ndarray) -> np.ndarray:
    """Flags packed into words along the last axis, padded with zeros."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., :flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _add(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: sum and carry of three bits in each place."""
    half = x ^ y
    return half ^ z, x & y | half & z


def _more_than(radius: int, fours: np.ndarray, twos: np.ndarray, ones: np.ndarray) -> np.ndarray:
    more, equal = np.zeros_like(ones), np.full_like(ones, _FULL)
    for bit, count in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            equal &= count
        else:
            more |= equal & count
            equal &= ~count
    return more


def close_lanes(wanted: np.ndarray, differing: Callable[[int, int, np.ndarray], np.ndarray], radius: int) -> np.ndarray:
    """Numbers of the ``wanted`` lanes that differ in at most ``radius`` (up to 7) of 64 bits.

    ``differing(a, b, at)`` gives for bits a to b a row of the words ``at`` in which
    differing lanes are set.
    """
    at = np.flatnonzero(wanted)
    far = ~wanted[at]
    ones, twos, fours = (np.zeros(len(at), np.uint64) for _ in range(3))
    for bit in range(0, 64, 8):
        d = differing(bit, bit + 8, at)
        for i in (0, 4):
            ones, a = _add(ones, d[i], d[i + 1])
            ones, b = _add(ones, d[i + 2], d[i + 3])
            twos, c = _add(twos, a, b)
            far |= fours & c
            fours |= c
        if bit >= 16:
            open_ = (far | _more_than(radius, fours, twos, ones)) != _FULL
            at, far, ones, twos, fours = (x[open_] for x in (at, far, ones, twos, fours))
            if not len(at):
                break
    near = ~(far | _more_than(radius, fours, twos, ones))
    word, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word] * 64 + lane


def neighbours(cell: np.ndarray, prints: np.ndarray, reach: int, radius: int) -> np.ndarray:
    """Pairs of close fingerprints at most ``reach`` places apart in a cell; rows of a cell are neighbours."""
    start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    size = np.diff(np.append(start, len(cell)))
    # With the largest cells first, those that are wide enough for a step are a prefix.
    first = np.argsort(-size, kind="stable")
    size = size[first]
    order = np.repeat(start[first] - np.cumsum(size) + size, size) + np.arange(len(cell))
    prints = prints[order]
    behind = np.repeat(np.cumsum(size), size) - np.arange(len(cell)) - 1
    bits = np.pad(_bits(prints), ((0, 0), (0, reach // 64 + 2)))
    found = [np.zeros((0, 2), np.uint64)]
    for step in range(1, min(reach, int(size.max(initial=0)) - 1) + 1):
        rows = int(size[size > step].sum())
        skip, shift = step // 64, _U(step % 64)

        def differing(a: int, b: int, at: np.ndarray) -> np.ndarray:
            low = bits[a:b, at + skip]
            if shift:
                low = low >> shift | bits[a:b, at + skip + 1] << (_U(64) - shift)
            return bits[a:b, at] ^ low

        one = close_lanes(_lanes(behind[:rows] >= step), differing, radius)
        found.append(np.stack([prints[one], prints[one + step]], axis=1))
    return np.concatenate(found)


def across(prints: np.ndarray, part: np.ndarray, radius: int, rows: int = 64) -> np.ndarray:
    """Pairs of close fingerprints that belong to different parts, each once or twice."""
    bits, found = _bits(prints), [np.zeros((0, 2), np.uint64)]
    width = bits.shape[1]
    for i in range(0, len(prints), rows):
        own = prints[i:i + rows]

        def differing(a: int, b: int, at: np.ndarray) -> np.ndarray:
            mine = np.stack([-(own >> _U(k) & _U(1)) for k in range(a, b)])
            return bits[a:b, at % width] ^ mine[:, at // width]

        wanted = _lanes(part[i:i + rows, None] != part[None, :])
        mine, other = np.divmod(close_lanes(wanted.ravel(), differing, radius), width * 64)
        found.append(np.stack([own[mine], prints[other]], axis=1))
    return np.concatenate(found)


def spanning(pairs: np.ndarray) -> np.ndarray:
    """Fewer pairs that connect the same values: each with the smallest that it can reach."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(label, end, least)
        label = label[label]
        if (label == before).all():
            break
    return np.stack([nodes, nodes[label]], axis=1)[label != np.arange(len(nodes))]


def cells(prints: DataFrame, radius: int) -> tuple[DataFrame, Column]:
    """(choice, fingerprint): every fingerprint once for each choice of parts that it may share with close ones; and its cell.

    The cell follows from the row, so it need not be shuffled.
    """
    parts = radius + SHARED
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum((1 << cuts[p + 1]) - (1 << cuts[p]) for p in chosen) for chosen in combinations(range(parts), SHARED)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))
    chosen = prints.select(F.posexplode(masks).alias("choice", "mask"), "fingerprint").select("choice", "fingerprint")
    return chosen, F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.get(masks, F.col("choice"))))


def _by_cell(reach: int, radius: int):
    """(a, b) links of neighbours in cells, and (cell, n) of the cells wider than the reach.

    Rows come sorted by cell.  A cell may be of any size: it is read in
    batches, each with the last rows of the one before.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints, last, n = np.zeros(0, np.int64), np.zeros(0, np.uint64), None, 0
        for batch in batches:
            new = batch.column("cell").to_numpy()
            cell = np.concatenate([cell[-reach:], new])
            prints = np.concatenate([prints[-reach:], batch.column("fingerprint").to_numpy().view(np.uint64)])
            links = spanning(neighbours(cell, prints, reach, radius)).view(np.int64)
            at = np.flatnonzero(np.append(True, new[1:] != new[:-1])) if len(new) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(at, len(new)))
            large = []
            for key, size in zip(new[at].tolist(), sizes.tolist()):
                n, last = (n + size if key == last else size), key
                if n > reach + 1 and n - size <= reach + 1:
                    large.append(key)
            none = pa.nulls(len(links), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(links[:, 0]), pa.nulls(len(large), pa.int64())]),
                pa.concat_arrays([pa.array(links[:, 1]), pa.nulls(len(large), pa.int64())]),
                pa.concat_arrays([none, pa.array(large, pa.int64())])], names=["a", "b", "cell"])
    return run


def _by_block(radius: int):
    def run(table: pa.Table) -> pa.Table:
        links = spanning(across(table["fingerprint"].to_numpy().view(np.uint64), table["component"].to_numpy(), radius)).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def block_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows of large cells (cell, fingerprint, component), once for each pair of blocks that they are compared in.

    The largest component of a cell needs no comparison with itself: its blocks
    meet those of all other components only.  Cells of one component are left out.
    """
    sizes = rows.groupBy("cell", "component").count()
    sizes = sizes.groupBy(F.col("cell").alias("_cell")).agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.ceil(F.max("count") / block_rows).alias("mains"), F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("others"))
    rows = rows.join(sizes.filter("others > 0"), F.col("cell") == F.col("_cell"))
    own = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("component") == F.col("main"), F.col("mains")).otherwise(F.col("others")))
    rows = rows.withColumn("own", own)

    def numbers(count: str):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    with_main = F.transform(numbers("mains"), lambda i: F.xxhash64("cell", F.lit("main"), i, "own"))
    with_others = F.transform(numbers("others"), lambda j: F.xxhash64("cell", F.lit("other"), F.least("own", j), F.greatest("own", j)))
    pairs = F.when(F.col("component") == F.col("main"), F.transform(
        numbers("others"), lambda j: F.xxhash64("cell", F.lit("main"), "own", j))).otherwise(F.concat(with_main, with_others))
    return rows.select(F.explode(pairs).alias("pair"), "fingerprint", "component")


def close_fingerprints(prints: DataFrame, radius: int = RADIUS, reach: int = REACH, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, component) of every fingerprint that is linked with another, by links of at most ``radius`` differing bits.

    ``prints`` has each fingerprint once.  Equal input gives equal components.
    """
    chosen, cell = cells(prints, radius)
    sorted_ = chosen.repartition(cell).select(cell.alias("cell"), "fingerprint").sortWithinPartitions("cell", "fingerprint")
    found = stage_table(sorted_.mapInArrow(_by_cell(reach, radius), "a long, b long, cell long"), "fingerprint-links")
    links = found.filter("a IS NOT NULL").select("a", "b")
    large = found.filter("cell IS NOT NULL").select("cell").distinct()
    if large.isEmpty():
        return components(links)
    linked = components(links).select(F.col("node").alias("fingerprint"), "component")
    rows = (chosen.select(cell.alias("cell"), "fingerprint").join(large, "cell", "left_semi").join(linked, "fingerprint", "left")
            .select("cell", "fingerprint", F.coalesce("component", "fingerprint").alias("component")))
    more = (block_pairs(stage_table(rows, "large-cells"), block_rows).groupBy("pair")
            .applyInArrow(_by_block(radius), "a long, b long"))
    return components(links.unionByName(more))


def near_duplicates(docs: DataFrame, radius: int = RADIUS, **options) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that a document reaches by links.
    Texts that are null or without words have fingerprint 0 and link like any
    other.  Rows without a doc_id link too, but name no component.  Other
    columns are ignored, and an empty table gives none.
    """
    prints = stage_table(fingerprints(docs), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = close_fingerprints(firsts.select("fingerprint"), radius, **options)
    labels = (firsts.join(linked, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    names = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    # Many documents may have one fingerprint, so each label meets them in several slices.
    labels = (labels.join(names, "component").select(F.col("fingerprint").alias("_fingerprint"), "component_id")
              .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))))
    own = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)), F.lit(0))
    return (prints.withColumn("slice", own.cast("int"))
            .join(labels, (F.col("fingerprint") == F.col("_fingerprint")) & (F.col("slice") == F.col("_slice")))
            .select("doc_id", "fingerprint", "component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, in hexadecimal, and the group of near duplicates that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
