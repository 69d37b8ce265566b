"""Pack token sequences of bounded length with as little padding as possible.

Which documents go together depends only on how many pieces there are of each
length, and there are no more lengths than tokens in a sequence.  So the plan is
made on that small table: again and again, the fullest combination of lengths
that still exist is found by a subset-sum search over bitsets, taken as often as
the lengths last, and removed.  Pieces then find their places by length and
number, each on its own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logalerts.llm import wordhash
from logalerts.session import stage_table

MAX_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces of one length that are numbered together.
BUCKET_ROWS = 20_000
FLUSH_BYTES = 8 << 20
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of many texts, by a byte-level BPE vocabulary file of the ``tokenizers`` library.

    Each different word of a block is encoded once, most of them in one call;
    words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items()}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = list(map(len, ranks))
        self.path = path
        self.special = [t["content"] for t in vocabulary["added_tokens"]]

    @cached_property
    def whole(self):
        """For texts that hold control strings; loaded when the first one comes."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in order, as unsigned 32-bit numbers."""
        for _, data, offsets in wordhash.text_blocks(texts):
            raw = data.tobytes()
            special = any(s.encode() in raw for s in self.special)
            starts, ends, first, joins = self._words(data, offsets)
            code, known = pd.factorize(wordhash.hash_spans(data, starts, ends))
            example = np.empty(len(known), np.int64)
            example[code] = np.arange(len(code))
            tokens, length, at = self._encode_words(raw, starts[example], ends[example], joins[example])
            own = length[code]
            ends_at = np.concatenate([[0], np.cumsum(own)])
            place = np.arange(ends_at[-1]) + np.repeat(at[code] - ends_at[:-1], own)
            ids = tokens[place]
            for i in range(len(offsets) - 1):
                if special and any(s.encode() in (text := raw[offsets[i]:offsets[i + 1]]) for s in self.special):
                    yield np.array(self.whole.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[ends_at[first[i]]:ends_at[first[i + 1]]]

    def _encode_words(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and how many each word has and where they begin."""
        order = np.argsort(~joins, kind="stable")
        words = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        n = int(joins.sum())
        joined = self.words.encode_to_numpy(b"".join(words[:n]).decode(), disallowed_special=())
        alone = [self.words.encode_ordinary(w.decode()) for w in words[n:]]
        # No token reaches over a cut, so the bytes that tokens stand for tell the words apart.
        last = np.searchsorted(np.cumsum(self.width[joined]), np.cumsum((ends - starts)[order[:n]]))
        lengths = np.concatenate([np.diff(last, prepend=-1), np.fromiter(map(len, alone), np.int64, len(alone))])
        length, at = np.empty_like(lengths), np.empty_like(lengths)
        length[order], at[order] = lengths, np.cumsum(lengths) - lengths
        return np.concatenate([joined, np.fromiter(chain.from_iterable(alone), np.uint32)]), length, at

    @staticmethod
    def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Parts that are tokenized alike alone and in their text: cut before white space that follows none.

        What precedes a cut is an ASCII sign or the end of a two-byte letter,
        which excludes the white space outside ASCII.  The last result tells which
        parts have such a cut at both ends, or could have: they may be joined anew.
        """
        space = wordhash.IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        solid = ~space & (data < 128)
        # Lead byte C2 also begins two kinds of white space; control signs 1C-1F are left uncut.
        solid &= data >= 33
        solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut[1:-1] = space[1:] & solid[:-1]
        cut[offsets] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        return starts, ends, np.searchsorted(starts, offsets), space[starts] & solid[ends - 1]


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Documents as pieces of token ids: (doc_id, piece, start, length, tokens).

    ``tokens`` holds little-endian unsigned 32-bit ids.  Every document ends
    with the end-of-document id, so a null or empty text is one piece of one id.
    Only a document longer than ``max_tokens`` is cut; its first piece takes
    what the full ones leave.  ``tokenizer`` is a file that every node can read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer(tokenizer)
        for batch in batches:
            rows, size, done = [], 0, 0
            doc_ids = batch.column("doc_id")
            for i, ids in enumerate(encoder.encode_texts(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                rows += [(i, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                size += 4 * len(ids)
                if size > FLUSH_BYTES or i == len(doc_ids) - 1:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array(at)), *(pa.array(c, t) for c, t in zip(
                            columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())))],
                        names=["doc_id", "piece", "start", "length", "tokens"])
                    rows, size = [], 0

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, rows.select(
        "doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
        F.lit(0).cast("long").alias("length"), F.lit(b"").alias("tokens")).schema)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths that exist and fill ``room`` best.  ``lengths`` falls; longer ones are preferred."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces by length: (length, first number, pieces, per sequence, sequence, offset).

    Of the pieces with that length, those from the first number on go to
    sequences from the given one on, so many to each, side by side from the offset.
    """
    counts = {n: c for n, c in counts.items() if c}
    used, places, sequence = dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts, reverse=True)
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, lengths, capacity - longest)]
        counts[longest] += 1
        each = {n: chosen.count(n) for n in chosen}
        times = min(counts[n] // m for n, m in each.items())
        offset = 0
        for length, m in each.items():
            places.append((length, used[length], m * times, m, sequence, offset))
            used[length] += m * times
            counts[length] -= m * times
            offset += m * length
        sequence += times
        lengths = [n for n in lengths if counts[n]]
    return places


def pack(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    These two replace any of the same name; all other columns stay.  Rows are numbered by doc_id and piece within their
    length, so equal input gives equal sequences.  An empty table gives none.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = {r["length"]: r["count"] for r in sizes}
    schema = "_length long, _from long, _pieces long, _each long, _sequence long, _offset long"
    places = spark.createDataFrame(plan(counts, capacity), schema)
    most = max(counts.values(), default=0)
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(-(-most // BUCKET_ROWS) or 1))
    own_columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*own_columns).alias("row"), "doc_id", "piece", "length", bucket.alias("_bucket"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("length", "_bucket").count().select(
        F.col("length").alias("_l"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = (rows.withColumn("_own", F.row_number().over(own) - 1)
                .join(buckets, (F.col("length") == F.col("_l")) & (F.col("_bucket") == F.col("_b")))
                .withColumn("_nth", F.col("_before") + F.col("_own")))
    # The places are bounded by the number of lengths, not by the data.
    placed = numbered.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                           & (F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_from") + F.col("_pieces")))
    nth = F.col("_nth") - F.col("_from")
    return placed.select(
        "row.*", (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))


def default_tokenizer() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_tokens(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Training sequences of documents, one row per piece with its tokens and its place."""
    return pack(stage_table(token_pieces(docs, tokenizer or default_tokenizer(), max_tokens), "pieces"), max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    digests = stage_table(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "pieces")
    return pack(digests)
