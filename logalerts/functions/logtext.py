"""Reading log lines: who logs in from where, addresses, message patterns, undone disguises."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILED_LOGIN = ("Failed password for ",)
PASSWORD_LOGIN = ("Accepted password for ",)
ANY_LOGIN = (*PASSWORD_LOGIN, "Accepted publickey for ")

# After the first of the phrases: the user, and the source, which follows the last " from ".
_LOGIN = r"(?s)(?:%s)(?:invalid user )?(.*) from ([^ \t\r]*)"
SUDO_COMMAND = r"(?s)sudo:(.*?) : .*?COMMAND=(.*)"
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"
# Words are looked at from their start only, so that long lines take no longer than they must.
_WORD_WITH_DIGIT = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"


def login(line: Column, phrases: tuple[str, ...]) -> tuple[Column, Column]:
    """Source and user of a login, or an attempt, that the line reports; the source is empty if it names none."""
    pattern = _LOGIN % "|".join(phrases)
    return F.regexp_extract(line, pattern, 2), F.regexp_extract(line, pattern, 1)


def sudo_command(line: Column) -> tuple[Column, Column]:
    """User and command of a line in which sudo reports a command."""
    return F.trim(F.regexp_extract(line, SUDO_COMMAND, 1)), F.regexp_replace(F.regexp_extract(line, SUDO_COMMAND, 2), r"\r\z", "")


def ipv4_addresses(line: Column) -> Column:
    """The different IPv4 addresses in a line.

    An address is a whole run of digits and dots, without dots at its ends.
    """
    runs = F.transform(F.regexp_extract_all(line, F.lit("[0-9.]+"), F.lit(0)), lambda run: F.trim(run, F.lit(".")))
    return F.array_distinct(F.filter(runs, lambda run: run.rlike(_IPV4)))


def message_pattern(line: Column) -> Column:
    """The line with every word that holds a digit replaced by ``<*>``, and single spaces between words."""
    words = F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), _WORD_WITH_DIGIT, "<*>")
    return F.trim(F.regexp_replace(words, r"[ \t]+", " "))


def loose_form(text: Column) -> Column:
    """The text with URL escapes of printable ASCII characters undone once, and A-Z lower-cased."""
    escaped = r"^(?:[2-6][0-9A-Fa-f]|7[0-9A-Ea-e])"
    # Each piece after a percent sign starts with what may be the two digits of an escape.
    pieces = F.transform(F.split(text, "%"), lambda piece, at: F.when(at == 0, piece).when(
        piece.rlike(escaped), F.concat(F.char(F.conv(F.substring(piece, 1, 2), 16, 10).cast("int")), F.substring(piece, 3, 2 ** 31 - 1))
    ).otherwise(F.concat(F.lit("%"), piece)))
    plain = F.when(text.contains("%"), F.array_join(pieces, "")).otherwise(text)
    return F.translate(plain, string.ascii_uppercase, string.ascii_lowercase)
