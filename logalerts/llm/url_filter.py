"""Judge web addresses by site rules and, where none fits, by weighted words.

Words are found in one pass over the address by an Aho-Corasick automaton.
Only whole words count: ``ads`` is found in ``my-ads.net``, not in ``loads``.
In a host a word also ends at a digit, as in ``casino24.net``, and a few
unmistakable ones are found within longer names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.llm import url_words

#: (host and path, verdict); a rule also holds for subdomains and for longer paths.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: One of these rejects an address.
STRICT_WORDS = url_words.forms(*url_words.STRICT.values())
#: One of these in the host rejects an address; elsewhere they are soft.
HOST_WORDS = url_words.forms(*url_words.HOST.values())
#: Two different ones of these reject an address.
SOFT_WORDS = url_words.forms(*url_words.SOFT.values())

HOST = re.compile(r"://([^/?#]*)")
HARMLESS = re.compile(rf"(?<![a-z])(?:adults?|sex|sexual)[-_.+]?(?:{'|'.join(url_words.HARMLESS_NEXT)})(?![a-z])")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or an address without ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(known, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(known, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_hits(strict: Sequence[str], soft: Sequence[str], in_host: Sequence[str] = (), parts: Sequence[str] = ()):
    """A function for ``mapInArrow`` that adds the numbers of different strict and soft words in ``_url``.

    A word and its plural are the same word.
    Words of ``in_host`` are strict in the host and soft elsewhere; ``parts`` are
    strict in the host, also within longer words.
    """
    kinds = {}
    for kind, terms in (("soft", soft), ("host", in_host), ("strict", strict), ("part", parts)):
        for term in terms:
            kinds.setdefault(term.lower(), set()).add(kind)
    base = url_words.base_words(kinds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ahocorasick.Automaton()
        for term, kind in kinds.items():
            words.add_word(term, (term, kind))
        if len(words):
            words.make_automaton()
        for batch in batches:
            counts = ([], [])
            for url in batch.column("_url").to_pylist():
                hits = (set(), set())
                if url and len(words):
                    text = HARMLESS.sub("-", url.lower())
                    host = HOST.search(text)
                    first, last = host.span(1) if host else (0, 0)
                    for end, (term, kind) in words.iter(text):
                        start = end + 1 - len(term)
                        named = first <= start and end < last
                        joined = str.isalpha if named else str.isalnum
                        if not (joined(text[start - 1:start]) or joined(text[end + 1:end + 2])):
                            if "strict" in kind or named and "host" in kind:
                                hits[1].add(base[term])
                            elif "soft" in kind or "host" in kind:
                                hits[0].add(base[term])
                        if named and "part" in kind:
                            hits[1].add(base[term])
                counts[0].append(len(hits[0]))
                counts[1].append(len(hits[1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["_url"]).columns, pa.array(counts[1], pa.int32()), pa.array(counts[0], pa.int32())],
                names=[*(n for n in batch.schema.names if n != "_url"), "strict_hits", "soft_hits"])
    return run


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str]] = SITE_RULES, strict: Sequence[str] = STRICT_WORDS,
               soft: Sequence[str] = SOFT_WORDS, min_soft: int = 2,
               in_host: Sequence[str] = HOST_WORDS, parts: Sequence[str] = url_words.PARTS) -> DataFrame:
    """(key, host, path, rule, verdict, strict_hits, soft_hits) for every row.

    The longest fitting rule decides.  Without one, an address is blocked for
    one strict word or ``min_soft`` different soft words in it.  Words of
    ``in_host`` and ``parts`` are strict in its host.  A null address
    has an empty host and path and is allowed.  Repeated rows are judged each.
    """
    host, path = host_and_path(F.col(url))
    hits = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.col(url).alias("_url"))
    out = hits.drop("_url").withColumns({"strict_hits": F.lit(0), "soft_hits": F.lit(0)}).schema
    counted = hits.mapInArrow(word_hits(tuple(strict), tuple(soft), tuple(in_host), tuple(parts)), out)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    bad = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= min_soft)
    return counted.withColumn("_rule", rule).select(
        key, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "strict_hits", "soft_hits")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by their addresses."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
