"""Literal, case-sensitive substring matching of log lines against rules."""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logalerts.schemas import Rule


def contains_any(line: Column, needles: Iterable[str]) -> Column:
    """True when ``line`` contains at least one needle; no needles never match.

    ``contains`` compares UTF-8 bytes as written: no case folding, no word
    boundary, no Unicode normalisation, no URL decoding.
    """
    terms = [line.contains(F.lit(n)) for n in needles if n is not None]
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, terms)


def rule_matches(line: Column, rule: Rule) -> Column:
    return contains_any(line, rule.needles)
