"""Following attacks through raw logs: sources, accounts, addresses, evidence, patterns, evasions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logalerts.functions import logtext
from logalerts.functions.matching import contains_any
from logalerts.operators.detect import rule_table_value, with_rule_hits
from logalerts.operators.spans import block_of


def _logins(log_lines: DataFrame, phrases: tuple[str, ...]) -> DataFrame:
    """(agent_id, observed_at, source, user) of the lines that report a login, or an attempt."""
    source, user = logtext.login(F.col("line"), phrases)
    return (log_lines.where(contains_any(F.col("line"), phrases))
            .select("agent_id", "observed_at", source.alias("source"), user.alias("user")).where("source <> ''"))


def ssh_attack_sources(log_lines: DataFrame) -> DataFrame:
    """Sources of failed SSH passwords: how many, on how many agents, for how many users, and later logins.

    Failures are counted per source, agent and user before they are brought
    together, and logins per source and time, so no busy source is held as rows.
    """
    tried = _logins(log_lines, logtext.FAILED_LOGIN).groupBy("source", "agent_id", "user").agg(
        F.count("*").alias("n"), F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    sources = tried.groupBy("source").agg(
        F.sum("n").alias("failures"), F.count_distinct("agent_id").alias("agents"), F.count_distinct("user").alias("users"),
        F.min("first").alias("first_failure"), F.max("last").alias("last_failure"))
    logins = _logins(log_lines, logtext.ANY_LOGIN).groupBy("source", "observed_at").agg(F.count("*").alias("n"))
    after = (logins.join(sources.select("source", "first_failure"), "source").where("observed_at > first_failure")
             .groupBy("source").agg(F.sum("n").alias("logins_after")))
    return sources.join(after, "source", "left").withColumn("logins_after", F.coalesce("logins_after", F.lit(0)))


def suspicious_logins(log_lines: DataFrame, span_seconds: float = 86_400) -> DataFrame:
    """Password logins to an account that had failed passwords within the span before, with the sudo commands after.

    Time is cut into blocks as long as the span, so a login only meets what
    lies in its own block and the one before or after.
    """
    span = int(span_seconds * 1_000_000)
    account = ["agent_id", "user"]
    t = F.unix_micros("observed_at")

    def dealt(rows: DataFrame, *blocks: int) -> DataFrame:
        return rows.withColumn("block", F.explode(F.array(*[block_of(F.col("observed_at"), span) + b for b in blocks])))

    logins = _logins(log_lines, logtext.PASSWORD_LOGIN).groupBy(*account, "source", "observed_at").agg(F.count("*").alias("copies"))
    failed = _logins(log_lines, logtext.FAILED_LOGIN).groupBy(*account, "observed_at").agg(F.count("*").alias("failed"))
    before = Window.partitionBy(*account, "block").orderBy("t").rangeBetween(-span, -1)
    found = (dealt(logins, 0).unionByName(dealt(failed, 0, 1), allowMissingColumns=True).withColumn("t", t)
             .withColumn("failures", F.sum("failed").over(before))
             .where("copies IS NOT NULL AND failures > 0").drop("failed"))
    user, command = logtext.sudo_command(F.col("line"))
    run = (log_lines.where(F.col("line").rlike(logtext.SUDO_COMMAND))
           .select("agent_id", "observed_at", user.alias("user"), command.alias("command")).distinct())
    later = dealt(run, 0, -1).select(*account, "block", F.col("command"), t.alias("at"))
    login = [*account, "source", "observed_at"]
    commands = (found.join(later, [*account, "block"]).where((F.col("at") > F.col("t")) & (F.col("at") <= F.col("t") + span))
                .groupBy(*login).agg(F.array_sort(F.collect_set("command")).alias("commands")))
    return (found.join(commands, login, "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*account, "source", F.col("observed_at").alias("login_at"), "failures",
                    F.coalesce("commands", F.array().cast("array<string>")).alias("commands")))


def address_activity(log_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Each IPv4 address and agent whose lines hold it: lines, alerts, rules, first and last time."""
    hits = with_rule_hits(log_lines.select("agent_id", "observed_at", "line"), rules)
    return (hits.select("agent_id", "observed_at", F.col("hits.rule").alias("names"), F.explode(logtext.ipv4_addresses(F.col("line"))).alias("address"))
            .groupBy("address", "agent_id").agg(
                F.count("*").alias("line_count"), F.sum(F.size("names")).cast("long").alias("alert_count"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("rules"),
                F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")))


def alert_evidence(log_lines: DataFrame, rules: DataFrame, span_seconds: float = 300) -> DataFrame:
    """The log rows within the span around every row of the same agent that matches a rule.

    Time is cut into blocks as long as the span.  All rows of a block with a
    hit are near it; for the rows of the blocks around it, the first and last hit
    of the block decide.  So lines meet one small row per agent and block.
    """
    span = int(span_seconds * 1_000_000)
    t = F.unix_micros("observed_at")
    lines = with_rule_hits(log_lines, rules).withColumn("block", block_of(F.col("observed_at"), span))
    hits = lines.where("size(hits) > 0").groupBy("agent_id", "block").agg(F.min(t).alias("first"), F.max(t).alias("last"))

    def seen_from(step: int, **known: str) -> DataFrame:
        none = F.lit(None).cast("long")
        return hits.select("agent_id", (F.col("block") + step).alias("block"), *[
            (F.col(known[c]) if c in known else none).alias(c) for c in ("own", "before", "after")])

    near = (seen_from(0, own="first").unionByName(seen_from(1, before="last")).unionByName(seen_from(-1, after="first"))
            .groupBy("agent_id", "block").agg(*[F.max(c).alias(c) for c in ("own", "before", "after")]))
    kept = F.col("own").isNotNull() | (t - F.col("before") <= span) | (F.col("after") - t <= span)
    return lines.join(near, ["agent_id", "block"]).where(kept).select(
        "agent_id", "source_file", "byte_offset", "observed_at", "line", F.array_sort(F.array_distinct("hits.rule")).alias("rules"))


def log_patterns(log_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Message patterns with their lines, agents, first and last time, and the lines that no rule covers."""
    lines = with_rule_hits(log_lines.select("agent_id", "observed_at", "line"), rules)
    by_agent = (lines.groupBy(logtext.message_pattern(F.col("line")).alias("pattern"), "agent_id").agg(
        F.count("*").alias("n"), F.min("observed_at").alias("first"), F.max("observed_at").alias("last"),
        F.count_if(F.size("hits") == 0).alias("bare")).where("pattern <> ''"))
    return by_agent.groupBy("pattern").agg(
        F.sum("n").alias("line_count"), F.count("agent_id").alias("agents"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.sum("bare").alias("uncovered"))


def rule_evasions(log_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Log rows that match a rule only once letter case and URL escapes are undone, in the line and the rule alike."""
    loose = rules.withColumn("needles", F.transform("needles", lambda n: F.struct(n.alias("exact"), logtext.loose_form(n).alias("loose"))))

    def evaded(line):
        return F.filter("rules", lambda r: F.exists(r["needles"], lambda n: line.contains(n["loose"]))
                        & ~F.exists(r["needles"], lambda n: F.col("line").contains(n["exact"])))

    # As the item of an array, the line's loose form is made once, not for every needle.
    found = F.flatten(F.transform(F.array(logtext.loose_form(F.col("line"))), evaded))
    return (log_lines.select("agent_id", "source_file", "observed_at", "line", rule_table_value(loose).alias("rules"))
            .select("agent_id", "source_file", "observed_at", "line", F.explode(found).alias("hit"))
            .select("agent_id", "source_file", "observed_at", F.col("hit.rule").alias("rule_name"), "hit.severity", "line"))
