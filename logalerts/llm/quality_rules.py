"""Reject documents of poor quality by their words and by lines that their site repeats.

Lines found in many different documents of one source are menus, notices and
other boilerplate.  They are removed, and a document that loses most of its
words with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
#: Different documents of a source that may share a line.
MAX_DOCS = 10
#: Part of its words that a document must keep.
MIN_KEPT = 0.5


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it and regardless of case; null for a blank line."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(bare != "", F.xxhash64(F.lower(bare)))


def line_ends(line: Column) -> Column:
    """Hashes of a line's first and last three words; a line with a word changed keeps one of them."""
    bare = F.lower(F.btrim(line, F.lit(SPACES)))
    return F.array(*(F.hash(F.lit(n), F.substring_index(bare, " ", n)) for n in (3, -3)))


def repeated_windows(windows: Column) -> Column:
    """Places of the 3-word windows that are found again in the text.

    ``windows`` has (hash, place) of every window, in order of hash; equal ones are neighbours.
    """
    def place_if_repeated(x: Column, i: Column) -> Column:
        return F.when((x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"]), x["i"])

    return F.array_sort(F.filter(F.transform(windows, place_if_repeated), lambda x: x.isNotNull()))


def text_signals(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lines)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", F.xxhash64("source", "text").alias("text_hash"),
                       F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
                       F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("full"))
    word = F.transform("words", lambda w: F.xxhash64(w))
    rows = rows.select("*", word.alias("hashes"), F.size("words").alias("n"))
    window = F.transform(F.sequence(F.lit(0), F.col("n") - 3), lambda i: F.struct(
        F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i")))
    rows = rows.withColumn("windows", F.when(F.col("n") >= 3, F.sort_array(window)))
    rows = rows.withColumn("again", repeated_windows(F.col("windows")))
    # Each repeated window adds its words up to the next one's first.
    covered = F.aggregate(
        F.transform("again", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, x: a + x)
    return rows.select(
        "doc_id", "source", "text_hash", F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.col("n_symbols").cast("long"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("full", lambda x: F.struct(
            line_hash(x).alias("h"), F.regexp_count(x, F.lit(WORD)).alias("n"), line_ends(x).alias("ends"))).alias("lines"))


def sharing_documents(signals: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """(doc_id, text_hash, source, lines, copy, shared): documents with lines that many of their source have.

    ``shared`` has the hashes of the lines that more than ``max_docs`` documents of
    the source have, those with the same lines (the same ``copy``) counted once.
    """
    docs = signals.select("doc_id", "text_hash", "source", "lines", F.xxhash64(
        "source", F.array_sort(F.array_distinct("lines.h"))).alias("copy"))
    each = docs.select("source", "copy", F.explode(F.array_distinct("lines.h")).alias("h"))
    many = (each.distinct().groupBy("source", "h").count().filter(F.col("count") > max_docs)
            .select(F.col("source").alias("_source"), F.col("h").alias("_h")))
    shared = (each.join(many, F.col("source").eqNullSafe(F.col("_source")) & (F.col("h") == F.col("_h")))
              .groupBy("copy").agg(F.collect_set("h").alias("shared")))
    return docs.join(shared, "copy").select(*docs.columns, "shared")


def stand_ins(lines: DataFrame) -> DataFrame:
    """(source, h, like): the lines that another line of their source stands for.

    ``lines`` has (source, h, n, ends) of each line of each document.  Of the
    lines with the same first or the same last three words, the most frequent one
    stands for all of a similar length.  That holds whether or not many documents
    have it, so pages that happen to repeat a line do not change what it is like.
    """
    each = lines.groupBy("source", "h").agg(F.count("*").alias("times"), F.min("n").alias("n"), F.min("ends").alias("ends"))
    each = each.select("source", "h", "n", "times", F.explode(F.array_distinct("ends")).alias("end"))
    first = each.groupBy(F.col("source").alias("_source"), F.col("end").alias("_end")).agg(
        F.max(F.struct("times", "h", "n")).alias("first"))
    return (each.join(first, F.col("source").eqNullSafe(F.col("_source")) & (F.col("end") == F.col("_end")))
            .filter(8 * F.abs(F.col("n") - F.col("first.n")) <= F.col("n") + F.col("first.n"))
            .groupBy("source", "h").agg(F.max("first")["h"].alias("like")).filter("h <> like"))


def boilerplate(sharing: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """(source, h) of the lines that more than ``max_docs`` different documents of a source share.

    Copies of one document with a few words changed here and there share most
    lines too, which makes none of them boilerplate.  So documents whose lines are
    the same or alike count once; a shared line is only like itself.
    """
    docs = sharing.dropDuplicates(["copy"]).select("source", "copy", "lines", "shared")
    line = docs.select("source", "copy", F.explode("lines").alias("line"), F.array_contains("shared", F.col("line.h")).alias("is_shared"))
    line = line.select("source", "copy", "is_shared", "line.*")
    like = stand_ins(line).select(F.col("source").alias("_source"), F.col("h").alias("_h"), "like")
    alike = (line.filter("NOT is_shared").join(like, F.col("source").eqNullSafe(F.col("_source")) & (F.col("h") == F.col("_h")))
             .groupBy("copy").agg(F.collect_set("h").alias("changed"), F.collect_set("like").alias("like")))
    none = F.array().cast("array<bigint>")
    lines = F.array_union(F.array_except("lines.h", F.coalesce("changed", none)), F.coalesce("like", none))
    return (docs.join(alike, "copy", "left").select("source", F.xxhash64(F.array_sort(lines)).alias("different"), F.explode("shared").alias("h"))
            .distinct().groupBy("source", "h").count().filter(F.col("count") > max_docs).select("source", "h"))


def judge_documents(docs: DataFrame, max_docs: int = MAX_DOCS, min_kept: float = MIN_KEPT,
                    min_words: int = 50, max_repeated_pct: int = 50) -> DataFrame:
    """One row per document with its signals, the hashes of its boilerplate lines and the verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_pct`` percent of them in repeated 3-word windows.  ``kept``:
    passed that, and at least ``min_kept`` of the words are outside boilerplate
    lines.  A null text has no words and fails.  Null sources are one source.
    Equal rows get equal verdicts; columns other than doc_id, source and text are ignored.
    """
    signals = stage_table(text_signals(docs), "quality-signals")
    sharing = stage_table(sharing_documents(signals, max_docs), "quality-sharing")
    removed = boilerplate(sharing, max_docs).select(F.col("source").alias("_source"), F.col("h").alias("_h"))
    lines = sharing.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", "source", F.explode(
        F.filter("lines", lambda x: F.array_contains("shared", x["h"]))).alias("line"))
    lost = (lines.join(removed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("line.h") == F.col("_h")))
            .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
            .agg(F.sum("line.n").alias("lost_words"), F.collect_set("_h").alias("boilerplate")))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost_words", F.lit(0))
    return (signals.join(lost, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                         & (F.col("text_hash") == F.col("_text_hash")), "left")
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), "boilerplate",
                    (~base & (left >= min_kept * F.col("n_words"))).alias("kept")))


def clean_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that are kept, without their boilerplate lines; all columns stay."""
    verdict = judge_documents(docs, **options).filter("kept").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"),
        F.col("boilerplate").alias("_boilerplate")).dropDuplicates(["_doc_id", "_text_hash"])
    clean = F.array_join(F.filter(F.split("text", "\n", -1), lambda x: ~F.coalesce(
        F.array_contains("_boilerplate", line_hash(x)), F.lit(False))), "\n")
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(clean)
    return (docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
            .join(verdict, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("source", "text") == F.col("_text_hash")))
            .select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, and the counts that decide it."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_hash", "boilerplate")
