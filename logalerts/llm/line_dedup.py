"""Find lines that many documents share, and drop them from the documents.

Every line is reduced to a 128-bit hash.  The hashes are range-partitioned and
sorted by hash, document and position, so each document's first occurrence of a
line is seen in passing and a line found everywhere spreads over many tasks.
What comes back per document is a bitmap of lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logalerts.session import stage_table

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCS = 10


def text_lines() -> Column:
    """The lines of ``text``; null or empty text is one empty line."""
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, h1, h2, at) of every line whose key has at least ``min_chars`` code points.

    The key is the line without white space around it, A-Z lower-cased.
    """
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines()).alias("at", "line"))
    keys = keys.withColumn("key", F.btrim("line", F.lit(SPACES))).filter(F.length("key") >= min_chars)
    # lower() would also change letters outside A-Z.
    plain = F.length("key") == F.octet_length("key")
    keys = keys.withColumn("key", F.when(plain, F.lower("key")).otherwise(F.translate("key", UPPER, LOWER)))
    return keys.select("doc_id", "text_hash", F.xxhash64("key").alias("h1"),
                       F.xxhash64(F.lit(1), "key").alias("h2"), "at")


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """Lines to keep, for each document that loses any: (doc_id, text_hash, keep).

    ``keep`` has an entry (word, bits) for every 64 lines of which some go: bit i
    of ``bits`` is 1 if line 64 * word + i stays.  Lines of other words all stay.
    A line goes when at least ``min_docs`` documents have it; with
    ``keep_first``, the first document in order of doc_id keeps its first one.
    Rows that repeat doc_id and text count as one document.
    """
    lines = stage_table(line_occurrences(docs, min_chars), "line-hashes")
    document, key = ["doc_id", "text_hash"], ["h1", "h2"]
    ordered = lines.repartitionByRange(*key, *document).sortWithinPartitions(*key, *document, "at")
    first = (ordered.withColumn("nth", F.row_number().over(Window.partitionBy(*key, *document).orderBy("at")))
             .filter("nth = 1"))
    shared = (first.groupBy(*key).agg(F.count("*").alias("docs"), F.min(F.struct(*document, "at")).alias("first"))
              .filter(F.col("docs") >= min_docs))
    gone = lines.join(shared, key)
    if keep_first:
        gone = gone.filter(~F.struct(*document, "at").eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, at % 64)")
    words = gone.groupBy(*document, F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy(*document).agg(F.sort_array(F.collect_list(
        F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep"))


def dropped_positions(keep: Column) -> Column:
    """Positions whose bit is 0, as an array."""
    def of_word(word: Column) -> Column:
        bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(word["bits"], i) == 0)
        return F.transform(bits, lambda i: word["word"] * 64 + i)
    return F.flatten(F.transform(keep, of_word))


def deduplicated(docs: DataFrame, **options) -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` after dropping, and n_lines and n_dropped.

    A document that loses nothing keeps its text as it is, null included.  One
    that loses every line gets an empty text.  These two columns replace any of
    the same name.
    """
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), **options).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("keep").alias("_keep"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = (docs.select(F.struct(*own).alias("row"), "doc_id", "text")
            .join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                  & (F.xxhash64("text") == F.col("_text_hash")), "left")
            .withColumns({"_lines": text_lines(), "_dropped": dropped_positions(F.col("_keep"))}))
    stays = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("_lines").cast("long") - 1), "_dropped")
    left = F.array_join(F.transform(stays, lambda i: F.get("_lines", i.cast("int"))), "\n")
    text = F.when(F.col("_keep").isNull(), F.col("text")).otherwise(left)
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in own), F.size("_lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without repeated lines, and without documents of which nothing else is left."""
    left = deduplicated(docs, **options)
    return left.filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(SPACES)) != "")).select(*docs.columns)


def document_lines_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document has and loses, with a checksum of the text that is left."""
    left = deduplicated(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
