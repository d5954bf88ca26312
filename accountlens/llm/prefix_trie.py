"""The trie of all prefixes that conversations share, to see what a cache of prompts would save.

Conversations are sorted by their turns, so those that share a prefix are neighbours, and the
number of turns that two neighbours share joins them. Going through these joins from the longest to the
shortest, a union-find merges neighbouring groups: every merge is a place where
conversations branch, and on the way up each group leaves one node per turn.

The sorted conversations are cut into blocks, each a forest of its own. A node that goes on into
the block before or behind has its part of every sum in each of them; only these few nodes, the edges of
the blocks, are merged afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.session import written

#: Turns, of different conversations, whose trie is built in one task.
BLOCK_TURNS = 250_000
#: Conversation ids that are joined to one string at most.
CHUNK_IDS = 4096
#: A word of a text, for counting.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a turn in the path of a conversation.
STEP = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("key binary, depth long, conv_id long, parent_key binary, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turns, in order, as one binary ``path`` of their hashes and as ``words`` in each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    paths = (turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        paths = paths.join(ids, "conv_id", "full")
    path = F.array_join(F.transform("turns.hash", lambda h: F.lpad(F.hex(h), 2 * STEP, "0")), "")
    return paths.select("conv_id", F.coalesce(F.unhex(path), F.lit(b"")).alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def _joined_ids(batches):
    """Rows sorted by path and id to one row per path and up to :data:`CHUNK_IDS` ids, these as text."""
    kept, ids = None, []

    def row():
        return pa.RecordBatch.from_pylist(
            [{"path": kept[0], "words": kept[1], "least": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))}],
            pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("least", pa.int64()),
                       ("n", pa.int64()), ("ids", pa.string())]))

    for batch in batches:
        words = batch.column("words")
        for k, (path, conv) in enumerate(zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())):
            if kept and (kept[0] != path or len(ids) == CHUNK_IDS):
                yield row()
                kept, ids = None, []
            kept = kept or (path, words[k].as_py())
            ids.append(conv)
    if kept:
        yield row()


def _distinct_paths(batches):
    """Sorted chunks of ids to one row per path: how many conversations end there, the least, and the hash of all."""
    block, last = TaskContext.get().partitionId(), None

    def row():
        last["ends_sha256"] = last["ends_sha256"].hexdigest()
        return pa.RecordBatch.from_pylist([last], pa.schema([
            ("block", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int32())), ("least", pa.int64()),
            ("n", pa.int64()), ("ends_sha256", pa.string())]))

    for batch in batches:
        for chunk in batch.to_pylist():
            ids = chunk.pop("ids").encode()
            if last and last["path"] == chunk["path"]:
                last["n"] += chunk["n"]
                last["ends_sha256"].update(b"," + ids)
                continue
            if last:
                yield row()
            last = {"block": block, **chunk, "ends_sha256": hashlib.sha256(ids)}
    if last:
        yield row()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their beginning."""
    n = min(len(a), len(b)) // STEP
    for k in range(n):
        if a[k * STEP:(k + 1) * STEP] != b[k * STEP:(k + 1) * STEP]:
            return k
    return n


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of 0 to ``depth`` turns."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(path[d * STEP:(d + 1) * STEP])
    return keys


def trie_nodes(paths: list[bytes], words: list[list[int]], n: list[int], least: list[int], ends: list[str | None],
               before: int = -1, behind: int = -1) -> list[dict]:
    """The nodes over sorted, different paths; nodes that go on outside have a key and only their part of each sum.

    ``before`` and ``behind`` tell how many turns the first and the last path
    share with their neighbours outside; -1 if there are none.
    """
    m = len(paths)
    first_keys, last_keys = _prefix_keys(paths[0], before), _prefix_keys(paths[-1], behind)
    depth = [len(p) // STEP for p in paths]
    shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    # Groups are intervals of paths, known by their first; each has one open node, at its depth.
    group, last = list(range(m)), list(range(m))
    n, least, ends = list(n), list(least), list(ends)
    leaves = [int(s < d) for s, d in zip([*shared, behind], depth)]
    children, saved, below = [0] * m, [0] * m, [[] for _ in range(m)]
    nodes: list[dict] = []

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def close(g: int) -> None:
        """Finish the group's open node and open the one above it."""
        d = depth[g]
        goes_on = g == 0 and d <= before
        key = first_keys[d] if goes_on else last_keys[d] if last[g] == m - 1 and d <= behind else None
        # The first copy of a turn saves nothing; it is in the block where the node begins.
        saved[g] += (n[g] - (not goes_on)) * (words[g][d - 1] if d else 0)
        for child in below[g]:
            nodes[child]["parent_key" if key else "parent_conv_id"] = key or least[g]
        below[g] = [len(nodes)]
        nodes.append({"key": key, "depth": d, "conv_id": least[g], "parent_key": None, "parent_conv_id": None,
                      "n_convs": n[g], "n_children": children[g], "n_leaves": leaves[g], "saved_tokens": saved[g],
                      "ends_sha256": ends[g]})
        depth[g], children[g], ends[g] = d - 1, int(not goes_on), None

    for i in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
        a, b = find(i), find(i + 1)
        for g in (a, b):
            while depth[g] > shared[i]:
                close(g)
        group[b], last[a] = a, last[b]
        n[a] += n[b]
        least[a] = min(least[a], least[b])
        children[a] += children[b]
        leaves[a] += leaves[b]
        saved[a] += saved[b]
        ends[a] = ends[a] or ends[b]
        few, many = sorted((below[a], below[b]), key=len)
        many.extend(few)
        below[a], below[b] = many, []
    while depth[0] >= 0:
        close(0)
    return nodes


def _block_nodes(schema: pa.Schema):
    def run(table: pa.Table) -> pa.Table:
        t = table.sort_by("path")
        columns = [t[c].to_pylist() for c in ("path", "words", "n", "least", "ends_sha256")]
        return pa.Table.from_pylist(trie_nodes(*columns, t["before"][0].as_py(), t["behind"][0].as_py()), schema)
    return run


def _neighbours(batches):
    """Turns that each block's first and last path share with the next path outside."""
    for batch in batches:
        rows = [(r["block"], *(-1 if r[outside] is None else shared_turns(r[own], r[outside])
                               for own, outside in (("first", "previous"), ("last", "next")))) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 3, names=["block", "before", "behind"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per different beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation is its turns by ``turn`` (null
    first; ties by role, then by a hash of the text). A null role or text is an empty one, repeated rows
    count as turns, rows without ``conv_id`` are left out, and other columns are ignored.
    ``conversations`` may name (by ``conv_id``) some that have no turns.

    Returns ``conv_id``, the smallest of the conversations that begin so, ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (in the subtree), ``saved_tokens`` (words in the
    subtree that a cache of prefixes needn't read again) and ``ends_sha256``, a hash of the ids of those that
    end here. Without conversations there are no rows. A conversation's turns, as hashes of 8 bytes, have to fit in memory.
    """
    spark = turns.sparkSession
    members = written(conversation_paths(turns, conversations), "prefix_trie")
    total = members.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // block_turns))
    chunks = written(members.repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                     .mapInArrow(_joined_ids, "path binary, words array<int>, least long, n long, ids string"),
                     "prefix_trie")
    paths = written(chunks.repartitionByRange(partitions, "path").sortWithinPartitions("path", "least")
                    .mapInArrow(_distinct_paths, "block long, path binary, words array<int>, least long, n long, "
                                                 "ends_sha256 string"), "prefix_trie")

    # One row per block, so the single window over them stays small.
    order = Window.orderBy("block")
    edges = (paths.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("block", "first", "last", F.lag("last").over(order).alias("previous"),
                     F.lead("first").over(order).alias("next"))
             .mapInArrow(_neighbours, "block long, before long, behind long"))
    schema = pa.schema([(f, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[t])
                        for f, t in (c.split() for c in NODE.split(", "))])
    nodes = written(paths.join(edges, "block").groupBy("block").applyInArrow(_block_nodes(schema), NODE), "prefix_trie")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = written(nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"),
        *sums, F.max("ends_sha256").alias("ends_sha256")), "prefix_trie")
    parents = crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("crossing_parent"))
    whole = nodes.where(F.col("key").isNull())
    return (whole.unionByName(crossing, allowMissingColumns=True).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "crossing_parent").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
