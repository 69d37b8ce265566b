"""Column expressions shared by the operators.  All run inside the JVM."""

from logalerts.functions.matching import contains_any, rule_matches
from logalerts.functions.timeparse import format_wire_time, parse_event_time
from logalerts.functions.wire import (
    decode_severity,
    decode_string_field,
    encode_alert,
    json_quote,
)

__all__ = [
    "contains_any",
    "decode_severity",
    "decode_string_field",
    "encode_alert",
    "format_wire_time",
    "json_quote",
    "parse_event_time",
    "rule_matches",
]
