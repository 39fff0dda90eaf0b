"""A trie over conversations: which ones begin with the same turns.

Every distinct sequence of first turns is a node. A trainer that packs
conversations by node encodes a shared beginning once, and the trie says how
much that saves and where conversations branch.

The trie is built by truncation peeling, from the deepest level up. A level's
nodes are the conversations that end there merged with what is left of the
level below. Each node is complete as soon as it is found: its totals are added
up in the same grouping. Then the last turn is stripped from all of them, and
the next level starts. Texts are hashed once and never shuffled; partial sums
are combined before each shuffle, so a beginning shared by very many
conversations is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources.storage import materialize

SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
#: What is left of a node when its last turn is stripped.
PEELED = ["path", "chars", "first_id", *SUMS]
NODE_SCHEMA = ("node binary, parent binary, depth int, first_id long, parent_first_id long, n_convs long, "
               "n_children long, n_leaves long, saved_chars long")
LEVEL_SCHEMA = ("node binary, depth int, parent binary, path array<binary>, chars array<int>, first_id long, "
                "n_convs long, n_children long, n_leaves long, saved_chars long")
#: Levels reached by this many conversations at most are peeled together, up to this many turns.
FEW_CONVERSATIONS, LOCAL_TURNS = 1000, 1_000_000
EMPTY_ARRAY_OF_STEPS = "array(struct(unhex(sha2('', 256)) AS node, 0 AS chars))"


def _sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value.cast("binary"), 256))


def prefix_steps(turns: str | Column) -> Column:
    """``array<struct<node binary, chars int>>``: the nodes that a conversation passes,
    the root first, with the code points of the turn that leads to each.

    A node is a hash over its parent and its turn. A null role or text counts as
    empty, and null turns as no turns.
    """
    def extend(steps: Column, turn: Column) -> Column:
        role, text = (F.coalesce(turn[part], F.lit("")) for part in ("role", "text"))
        node = _sha256(F.concat(F.element_at(steps, -1)["node"], _sha256(role), text.cast("binary")))
        return F.concat(steps, F.array(F.struct(node.alias("node"), F.char_length(text).alias("chars"))))

    column = F.col(turns) if isinstance(turns, str) else turns
    steps = F.aggregate(column, F.expr(EMPTY_ARRAY_OF_STEPS), extend)
    return F.coalesce(steps, F.expr(EMPTY_ARRAY_OF_STEPS))


def _local_peel(top: int):
    """Peel every level down from the deepest to ``top`` for the conversations below one
    node of that level, and return all their nodes."""
    def peel(rows: pd.DataFrame) -> pd.DataFrame:
        ended: dict[int, list] = {}
        for path, chars, first_id, *sums in rows[PEELED].itertuples(index=False, name=None):
            ended.setdefault(len(path) - 1, []).append((path, chars, first_id, np.array(sums)))
        found, level = [], {}
        for depth in range(max(ended), top - 1, -1):
            stripped = [(path, chars, first_id, np.array([sums[0], 1, *sums[2:]]))
                        for path, chars, first_id, sums in level.values()]
            level = {}
            for path, chars, first_id, sums in ended.get(depth, []) + stripped:
                held = level.get(path[depth])
                if held is not None:
                    path, chars, sums = held[0], held[1], held[3] + sums
                    first_id = min((i for i in (held[2], first_id) if not pd.isna(i)), default=None)
                level[path[depth]] = (path, chars, first_id, sums)
            for node, (path, chars, _, sums) in level.items():
                sums[2] = max(sums[2], 1)
                sums[3] += (sums[0] - 1) * chars[depth]
                found.append((node, depth, path[depth - 1], *level[node][:3], *sums))
        nodes = pd.DataFrame(found, columns=["node", "depth", "parent", *PEELED])
        # Only the nodes of the last level are peeled further.
        for column in ("path", "chars"):
            nodes[column] = [kept[:top + 1] if depth == top else None
                             for kept, depth in zip(nodes[column], nodes["depth"], strict=True)]
        return nodes
    return peel


def _level(members: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level from the conversations that end there and the stripped
    nodes of the level below."""
    chars = F.get("chars", F.lit(depth))
    return members.groupBy(F.get("path", F.lit(depth)).alias("node")).agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.min("first_id").alias("first_id"),
        *(F.sum(c).alias(c) for c in SUMS)
    ).select("node", F.lit(depth).alias("depth"), F.get("path", F.lit(depth - 1)).alias("parent"), "path", "chars",
             "first_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
             (F.col("saved_chars") + (F.col("n_convs") - 1) * chars).alias("saved_chars"))


def _rounds(longest: list[int]) -> list[tuple[int, int]]:
    """``(top, bottom)`` levels to peel at once, from the bottom up; ``longest[d]`` is the
    number of conversations with ``d`` turns or more."""
    rounds, bottom = [], len(longest) - 1
    while bottom >= 0:
        top = bottom
        while top > 1 and longest[top - 1] <= FEW_CONVERSATIONS and (
                longest[top - 1] * (bottom - top + 2) <= LOCAL_TURNS):
            top -= 1
        rounds.append((top, bottom))
        bottom = top - 1
    return rounds


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id",
                turns_column: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``conversations`` has one row per conversation, with a whole-number id;
    ``turns_column`` is an array of structs with ``role`` and ``text``. The first result
    has one row per node: ``node`` and ``parent`` (hashes; the root has no parent),
    ``depth`` (turns; 0 for the root), ``first_id`` (the smallest id of its conversations,
    so its turns are the first ``depth`` turns of that conversation), ``parent_first_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree,
    itself included) and ``saved_chars`` (code points that its subtree saves when each
    node's turn is encoded once instead of once per conversation). The second result is
    ``(id, node)`` with one row per input row.

    Conversations without turns end at the root. Repeated rows count as often as they
    occur. Null ids count, but are never the smallest unless there is no other. Other
    columns are ignored. An empty table gives no nodes.

    A level takes one job. Levels that only a few very long conversations reach are
    peeled together, each beginning of them in one task, so that one conversation with
    thousands of turns does not take thousands of jobs.
    """
    spark = conversations.sparkSession
    folder = new_run_dir(spark, "prefix-trie")
    paths = conversations.select(F.col(id_column).cast("long").alias("id"), prefix_steps(turns_column).alias("steps"))
    paths = paths.select("id", F.col("steps.node").alias("path"), F.col("steps.chars").alias("chars"),
                         (F.size("steps") - 1).alias("depth"))
    # Ordered by depth, so that each level reads only its own part of the files.
    paths = materialize(paths.repartitionByRange("depth", "id"), f"{folder}/paths")
    ends = paths.select("id", F.element_at("path", -1).alias("node"))
    lengths = {r.depth: r["count"] for r in paths.groupBy("depth").count().collect()}
    if not lengths:
        return spark.createDataFrame([], NODE_SCHEMA), ends
    longest = list(accumulate(lengths.get(d, 0) for d in range(max(lengths), -1, -1)))[::-1]

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    peeled, levels = None, []
    for top, bottom in _rounds(longest):
        members = paths.where(F.col("depth").between(top, bottom)).select(
            "path", "chars", F.col("id").alias("first_id"), one.alias("n_convs"), none.alias("n_children"),
            none.alias("n_leaves"), none.alias("saved_chars"))
        if peeled is not None:
            members = members.union(peeled)
        if top == bottom:
            level = _level(members, top)
        else:
            level = members.groupBy(F.get("path", F.lit(top))).applyInPandas(_local_peel(top), LEVEL_SCHEMA)
        levels.append(f"{folder}/depth-{top}")
        level = materialize(level, levels[-1])
        peeled = level.where(F.col("depth") == top).select(
            F.slice("path", 1, top), F.slice("chars", 1, top), "first_id", "n_convs", one, "n_leaves", "saved_chars")

    nodes = spark.read.schema(LEVEL_SCHEMA).parquet(*levels).drop("path", "chars")
    root = level.select(F.col("node").alias("parent"), F.col("first_id").alias("parent_first_id"))
    parents = nodes.where("n_children > 0 AND depth > 0").select(
        F.col("node").alias("parent"), F.col("first_id").alias("parent_first_id"))
    # The root is the parent of a whole level, so it is added without dealing rows by parent.
    first_two = nodes.where("depth <= 1").join(F.broadcast(root), "parent", "left")
    deeper = nodes.where("depth > 1").join(parents, "parent", "left")
    columns = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    return first_two.select(columns).union(deeper.select(columns)), ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: the SHA-256 hex digest of each node's ids in ascending order,
    joined by commas.

    Ids are joined in runs where they lie after a distributed sort. Only these runs,
    thousands of ids each, meet per node, and they are hashed as a stream, so no list is
    ever held whole. Null ids are left out.
    """
    def join_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [(node, ids.iloc[0], ",".join(map(str, ids)))
                    for node, ids in batch.groupby("node", sort=False)["id"]]
            yield pd.DataFrame(runs, columns=["node", "first", "ids"])

    def hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"], strict=True):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "digest"])
        if current is not None:
            yield pd.DataFrame({"node": [current], "digest": [digest.hexdigest()]})

    known = ends.where("id IS NOT NULL")
    id_type = known.schema["id"].dataType.simpleString()
    runs = (known.repartitionByRange("node", "id").sortWithinPartitions("node", "id")
            .mapInPandas(join_runs, f"node binary, first {id_type}, ids string"))
    return (runs.repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(hash_runs, "node binary, digest string"))
