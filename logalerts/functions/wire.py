"""The alert wire format: one compact JSON object per line.

Encoding writes ``{"agent_id":..,"ts":..,"rule":..,"severity":N,"src":..,"line":..}``
with exactly these escapes: quote and backslash get a backslash; LF, CR and tab
become ``\\n``, ``\\r``, ``\\t``; other characters below U+0020 become
``\\u00XX`` (upper-case hex); everything else is written as is.

Decoding is the server's lenient reading, a text search rather than a JSON
parse: a string field is the text after the first ``"key":"`` anywhere in the
line, up to the first unescaped quote or the end of the line, with the five
escapes above undone and every other backslash sequence kept as written.
Severity is the first run of ASCII digits after the first ``"severity":``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_ESCAPE = '[\\x00-\\x1f"\\\\]'
# Control characters other than tab, LF and CR, written as \u00XX.
_OTHER_CONTROLS = [c for c in range(0x20) if c not in (0x09, 0x0A, 0x0D)]


def _escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, escaped in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    for code in _OTHER_CONTROLS:
        out = F.replace(out, F.lit(chr(code)), F.lit(f"\\u{code:04X}"))
    return out


def json_quote(text: Column) -> Column:
    """A string as a JSON string literal; the escape chain runs only on dirty text."""
    body = F.when(text.rlike(_NEEDS_ESCAPE), _escape(text)).otherwise(text)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_alert(agent_id: Column, ts: Column, rule: Column, severity: Column,
                 src: Column, line: Column) -> Column:
    """The wire line of one alert; NULL strings are written as '' and NULL severity as 0."""
    def s(c: Column) -> Column:
        return json_quote(F.coalesce(c, F.lit("")))

    return F.concat(
        F.lit('{"agent_id":'), s(agent_id),
        F.lit(',"ts":'), s(ts),
        F.lit(',"rule":'), s(rule),
        F.lit(',"severity":'), F.coalesce(severity, F.lit(0)).cast("string"),
        F.lit(',"src":'), s(src),
        F.lit(',"line":'), s(line),
        F.lit("}"),
    )


# An escape starts at a backslash preceded by an even run of backslashes
# (pairs are escaped backslashes), so each pass keeps ``$1`` - the pairs -
# and rewrites only the escape itself; pairs are collapsed last.
_AFTER_PAIRS = r"(?<!\\)((?:\\\\)*)\\"
_UNESCAPES = (('"', '"'), ("n", "\n"), ("r", "\r"), ("t", "\t"))


def _unescape(raw: Column) -> Column:
    out = raw
    for code, char in _UNESCAPES:
        out = F.regexp_replace(out, F.lit(_AFTER_PAIRS + code), F.lit("$1" + char))
    return F.replace(out, F.lit("\\\\"), F.lit("\\"))


def decode_string_field(value: Column, key: str) -> Column:
    """Lenient read of string field ``key``; '' when the key is absent.

    Escapes pair left to right, so ``C:\\\\new`` keeps its backslash and does not
    become a newline; ``\\/`` and ``\\u00e9`` stay as written.  Every step is a
    built-in expression and stays in generated code.
    """
    pattern = '(?s)"' + key + '":"((?:[^"\\\\]++|\\\\.?)*+)'
    raw = F.regexp_extract(value, pattern, 1)
    return F.when(raw.contains("\\"), _unescape(raw)).otherwise(raw)


def decode_severity(value: Column) -> Column:
    """First digit run after ``"severity":``; 0 when none; NULL beyond 32 bits.

    Signs and fractions are not read, so -3 gives 3 and 3.9 gives 3.
    """
    digits = F.regexp_extract(value, '"severity":[^0-9]*([0-9]+)', 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
