"""The trie of conversation prefixes: where conversations branch, and what shared prefixes save.

A conversation is a path of turn ids.  Conversations with the same first turns lie in
one container under the trie node that these turns lead to, at first all in one.  A
container with too many turns is burst: its conversations move into new containers by
their next turn id.  The rest are sorted, each in one piece, and swept into nodes.  The
nodes at which containers were burst are added up from their children, deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logalerts.session import stage_table

#: Turns that a container may hold before it is burst, and that a task sweeps at a time.
MOST_TURNS = 100_000
#: Characters of a turn id: 32 of a digest of role and text, and 8 for the length of the text.
ID = 40
_LENGTH = 8

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, end_conv_id long, up string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the turn ids of each conversation in order, joined.

    ``turns`` has conv_id, turn, role and text; a null turn comes first, equal
    ones are ordered by their ids, and a null role or text counts as empty.
    ``conversations`` names conversations that may have no turns.  Rows without
    a conv_id are left out.  The ids of one conversation are held as one value.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                   F.lpad(F.hex(F.length(text)), _LENGTH, "0"))
    rows = turns.select("conv_id", F.struct("turn", own.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_join(F.sort_array(F.collect_list("turn"))["id"], "").alias("path")))


def sweep(table: pa.Table) -> pa.Table:
    """Nodes of whole containers, from different paths that each name their container's head."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("path", "head", "n", "conv_id"))))
    first, depth, parent, convs, children, chars, end, up = ([] for _ in range(8))

    def node(above: int | None, at: int, path: str) -> int:
        for column, value in ((first, None), (depth, at), (parent, above), (convs, 0), (children, 0), (end, None), (up, None),
                              (chars, int(path[ID * at - _LENGTH:ID * at], 16) if at else 0)):
            column.append(value)
        return len(first) - 1

    before, trail, top = None, [], 0
    for path, head, n, conv in rows:
        if head != before:
            before, top = head, len(head) // ID
            trail = [node(None, top, path)]
            up[trail[0]] = head[:-ID] if head else None
        else:
            same = top
            while same < top + len(trail) - 1 and path.startswith(last[ID * same:ID * same + ID], ID * same):
                same += 1
            del trail[same - top + 1:]
        for at in range(top + len(trail), len(path) // ID + 1):
            children[trail[-1]] += 1
            trail.append(node(trail[-1], at, path))
        first[trail[-1]] = end[trail[-1]] = conv
        convs[trail[-1]] = n
        last = path
    leaves = [int(not c) for c in children]
    saved = [0] * len(first)
    for i in range(len(first) - 1, -1, -1):
        saved[i] += (convs[i] - 1) * chars[i]
        if (above := parent[i]) is not None:
            convs[above] += convs[i]
            leaves[above] += leaves[i]
            saved[above] += saved[i]
            first[above] = first[i] if first[above] is None else min(first[above], first[i])
    columns = (first, depth, [None if p is None else first[p] for p in parent], convs, children, leaves, saved, end)
    return pa.table([*(pa.array(c, pa.int64()) for c in columns), pa.array(up, pa.string())],
                    names=[c.split()[0] for c in NODES.split(", ")])


def _burst_nodes(tops: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """Nodes at which containers were burst, from their children and the conversations that end there."""
    parts = tops.withColumn("head", F.col("up")).unionByName(ended.select(
        "head", "conv_id", F.col("n").alias("n_convs"), F.col("conv_id").alias("end")), allowMissingColumns=True)
    found = parts.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("up").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"), F.min("end").alias("end_conv_id"))
    chars = F.conv(F.substring("head", -_LENGTH, _LENGTH), 16, 10).cast("long") if depth else F.lit(0)
    return found.select(
        "conv_id", F.lit(depth).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("saved") + (F.col("n_convs") - 1) * chars).alias("saved_tokens"), "end_conv_id",
        (F.substring("head", 1, ID * (depth - 1)) if depth else F.lit(None).cast("string")).alias("up"), "head")


def prefix_trie(paths: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row per node of the trie of ``paths`` (conv_id, path).

    A node is named by its smallest conversation and its depth; the root has
    depth 0.  ``parent_conv_id``: the parent's conversation; ``n_convs``:
    conversations that start with the node's turns; ``n_children``; ``n_leaves``:
    childless nodes at or below it; ``saved_tokens``: characters at or below it
    that are stored once instead of once for each conversation; ``end_conv_id``:
    the smallest conversation that ends there, or null.  An empty table gives no nodes.
    """
    rest = stage_table(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "trie-paths")
    turns = rest.agg(F.sum(F.length("path") / ID + 1)).first()[0] or 0
    containers, ends, depth = [], [], 0
    while True:
        rest = rest.withColumn("head", F.substring("path", 1, ID * depth))
        large = stage_table(rest.groupBy("head").agg(F.sum(F.length("path") / ID - depth + 1).alias("turns"), F.count("*").alias("rows"))
                            .filter((F.col("turns") > most_turns) & (F.col("rows") > 1)).select("head"), "trie-heads")
        containers.append(rest.join(large, "head", "left_anti").select("path", "head", "n", "conv_id"))
        if large.isEmpty():
            break
        burst = stage_table(rest.join(large, "head", "left_semi").select("path", "head", "n", "conv_id"), "trie-burst")
        ends.append(burst.filter("path = head"))
        rest, depth = burst.filter("path <> head"), depth + 1
    shard = F.pmod(F.xxhash64("head"), F.lit(int(turns // most_turns) + 1))
    nodes = stage_table(reduce(DataFrame.unionByName, containers).groupBy(shard.alias("shard")).applyInArrow(sweep, NODES), "trie-nodes")
    if not ends:
        return nodes.drop("up")
    heads = None
    for depth in range(len(ends) - 1, -1, -1):
        tops = nodes.filter((F.col("depth") == depth + 1) & F.col("up").isNotNull())
        if heads is not None:
            tops = tops.unionByName(heads.filter(F.col("depth") == depth + 1).drop("head"))
        found = stage_table(_burst_nodes(tops, ends[depth], depth), "trie-heads")
        heads = found if heads is None else heads.unionByName(found)
    above = heads.select(F.col("head").alias("_head"), F.col("conv_id").alias("_conv_id"))
    return (nodes.unionByName(heads.drop("head")).join(above, F.col("up") == F.col("_head"), "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id")).drop("up", "_head", "_conv_id"))


def member_digests(paths: DataFrame) -> DataFrame:
    """(end_conv_id, ends_sha256) for each different path: its smallest conversation, and the SHA-256 of all, ascending, comma-joined.

    A digest is taken over sorted rows as they pass, so any number of
    conversations may have one path.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = digest = None
        for batch in batches:
            done = ([], [])
            for own, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if own == key:
                    digest.update(b",%d" % conv)
                    continue
                if key is not None:
                    done[0].append(first), done[1].append(digest.hexdigest())
                key, first, digest = own, conv, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.int64()), pa.array(done[1], pa.string())], names=["end_conv_id", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([digest.hexdigest()])], names=["end_conv_id", "ends_sha256"])

    return (paths.select(F.md5("path").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(run, "end_conv_id long, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """The nodes of the trie of all conversations, each with a digest of the conversations that end there."""
    paths = stage_table(conversation_paths(turns, conversations), "conversation-paths")
    digests = member_digests(paths).withColumnRenamed("end_conv_id", "_end_conv_id")
    return (prefix_trie(paths, most_turns).join(digests, F.col("end_conv_id") == F.col("_end_conv_id"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
