"""Rebuild conversations from an event log and format them for training.

An application that streams replies logs events, not messages: a message is
started, its text arrives in pieces, is edited or generated anew.  The events of
each message are folded in order of their sequence numbers into its final text.
The messages of a conversation are then rendered with role markers, with a loss
mask that covers what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

EVENTS_SCHEMA = "conv_id bigint, message bigint, seq bigint, kind string, role string, text string"


def escape(text: Column) -> Column:
    r"""Break control strings in a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: (conv_id, message, role, text).

    Events have a message number, a sequence number and a kind: ``start`` begins
    a message, ``delta`` adds text, ``edit`` replaces all text so far and
    ``regenerate`` discards it.  Other kinds and null texts add nothing.  The
    role is that of the last event that names one, '' if none does.  An event
    delivered again, with equal values throughout, counts once.
    """
    events = events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(F.struct("seq", "kind", "role", "text")))
    log = events.groupBy("conv_id", "message").agg(ordered.alias("log"))
    resets = F.col("log.kind")
    last_reset = F.array_max(F.transform(resets, lambda kind, i: F.when(kind.isin("edit", "regenerate"), i).otherwise(-1)))
    log = log.withColumns({"from": F.greatest(last_reset, F.lit(0)), "roles": F.array_compact(F.col("log.role"))})
    said = F.filter("log", lambda e, i: (i >= F.col("from")) & e["kind"].isin("delta", "edit"))
    return log.select("conv_id", "message", F.coalesce(F.get("roles", F.size("roles") - 1), F.lit("")).alias("role"),
                      F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, formatted, segments).

    ``formatted`` joins the text of ``segments``; each has ``loss``, true where
    it is an assistant's text.  Control strings inside texts are escaped.
    Messages stand in order of their numbers.  Null conversation ids are one conversation.
    """
    def pieces(m: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), escape_role(m["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(m["text"]).alias("text"), (m["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))

    talks = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("all"))
    talks = talks.select("conv_id", F.flatten(F.transform("all", pieces)).alias("segments"))
    return talks.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """Read (role, text) of each message back from a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)

    def message(part: Column) -> Column:
        body = F.substring_index(part, END + "\n", 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape_role(role).alias("role"),
                        unescape(F.substr(body, F.length(role) + 2)).alias("text"))
    return F.transform(parts, message)


def format_conversations(events: DataFrame) -> DataFrame:
    """Conversations ready for training, from the log of their events."""
    return render(fold_messages(events))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what can be read back from formatted conversations."""
    turns = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                             parse(F.col("formatted")).alias("turns"),
                             F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("said"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("said", "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
