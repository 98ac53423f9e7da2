"""A prefix trie of conversations: which openings they share, and how many words the sharing saves.

A node stands for a sequence of first turns; the conversations that begin with
it are its members. Conversations become rows of turn ids, sorted as such and
dealt to shards by range, so that the members of a node are neighbours. In a
shard, the ids form matrices padded to equal length. A column change mask, once
or-accumulated from left to right, marks the rows at which the nodes of every
depth start, and one ``reduceat`` per depth sums up all nodes of that depth.

Only nodes that hold the last row of one shard and the first row of the next
lie in several shards. Each shard knows how much its outermost rows share with
their neighbours, so it counts every turn in one place only, and the parts of
such nodes just add up.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberscope.llm.tables import words_of, write_and_reread

COLUMNS = 32  # turns in one padded matrix; longer conversations take several
SHARD_TURNS = 1_000_000  # aimed at; a shard needs about 100 bytes a turn
PAD = np.iinfo(np.int64).min  # sorts before every turn id

NODE_PARTS = pa.schema([
    ("shard", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("key", pa.binary()), ("parent_key", pa.binary()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.list_(pa.int64()))])
NODE_PARTS_DDL = ("shard int, depth bigint, conv_id bigint, parent_conv_id bigint, key binary, parent_key binary, "
                  "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>")


def gather_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``(conv_id, turns)`` with each conversation's turns in order, a null order first.

    A null role or text is empty. Rows without a conversation id belong to none and are left out.
    """
    turn = F.struct(F.col(order).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    return (turns.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("bigint").alias("conv_id"))
                 .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                 .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _padded(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, low: int) -> np.ndarray:
    """Columns ``low`` to ``low + COLUMNS`` of ``rows``, padded where a row ends."""
    at = low + np.arange(min(COLUMNS, int(lengths[rows].max()) - low))
    inside = at < lengths[rows, None]
    return np.where(inside, flat[np.where(inside, starts[rows, None] + at, 0)], PAD)


def sorted_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """The rows ordered by their turn ids, a sequence before its continuations, equal ones by conversation."""
    by_length = np.lexsort((convs, lengths))
    ends = lengths[by_length]
    rows = by_length[:0]
    for low in range(int(lengths.max(initial=0) - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        joining = by_length[np.searchsorted(ends, low, "right"):np.searchsorted(ends, low + COLUMNS, "right")]
        rows = np.concatenate([joining[np.argsort(convs[joining], kind="stable")], rows])
        rows = rows[np.lexsort(_padded(flat, starts, lengths, rows, low).T[::-1])]
    return np.concatenate([by_length[:np.searchsorted(ends, 0, "right")], rows])


def shared_turns(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it; the rows are sorted."""
    shared = np.zeros(len(lengths), dtype=np.int64)
    same_so_far = np.arange(1, len(lengths))
    for low in range(0, int(lengths.max(initial=0)), COLUMNS):
        rows = same_so_far[(lengths[same_so_far] > low) & (lengths[same_so_far - 1] > low)]
        if not len(rows):
            break
        matrix = _padded(flat, starts, lengths, np.concatenate([rows, rows - 1]), low)
        here, before = matrix[:len(rows)], matrix[len(rows):]
        changed = np.logical_or.accumulate((here != before) | (here == PAD), axis=1)
        shared[rows] += (~changed).sum(axis=1)
        same_so_far = rows[~changed[:, -1]]
    return shared


def _prefix_keys(ids: np.ndarray, depth: int) -> list[bytes]:
    """A name for each prefix of ``ids`` up to ``depth`` turns, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()] if depth >= 0 else []
    for turn in ids[:max(depth, 0)]:
        digest.update(turn.tobytes())
        keys.append(digest.copy().digest())
    return keys


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard, or its part of those that its neighbours hold as well."""
    shard = shard.combine_chunks()
    ids, convs = shard["ids"].combine_chunks(), shard["conv_id"].to_numpy()
    lengths = ids.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = ids.flatten().to_numpy()
    flat = flat if len(flat) else np.array([PAD])
    order = sorted_rows(flat, starts, lengths, convs)
    words = np.concatenate([[0], np.cumsum(shard["words"].combine_chunks().flatten().to_numpy(), dtype=np.int64)])
    convs, lengths, starts = convs[order], lengths[order], starts[order]
    before, after, number = (shard[c][0].as_py() for c in ("before", "after", "shard"))
    shared = shared_turns(flat, starts, lengths)
    shared[0] = max(before, 0)
    is_leaf = np.append(shared[1:], after) < lengths
    first_keys = _prefix_keys(flat[starts[0]:starts[0] + lengths[0]], before)
    last_keys = _prefix_keys(flat[starts[-1]:starts[-1] + lengths[-1]], after)

    parts, rows = [], np.arange(len(convs))
    parents = parent_convs = parent_keys = None
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        new = shared[rows] < depth
        new[0] = True
        at = np.flatnonzero(new)
        total = lambda values: np.add.reduceat(values.astype(np.int64), at)
        saved = np.where(shared[rows] >= depth, words[starts[rows] + shared[rows]] - words[starts[rows] + max(depth - 1, 0)], 0)
        smallest, ended = np.minimum.reduceat(convs[rows], at), lengths[rows] == depth
        keys = np.full(len(at), None, dtype=object)
        if depth < len(first_keys):
            keys[0] = first_keys[depth]
        if depth < len(last_keys):
            keys[-1] = last_keys[depth]
        above = np.searchsorted(parents, rows[at], "right") - 1 if depth else None
        nothing = np.full(len(at), None, dtype=object)
        parts.append(pa.Table.from_arrays([
            pa.array(np.full(len(at), number), pa.int32()), pa.array(np.full(len(at), depth), pa.int64()),
            pa.array(smallest), pa.array(parent_convs[above] if depth else nothing, pa.int64()),
            pa.array(keys, pa.binary()), pa.array(parent_keys[above] if depth else nothing, pa.binary()),
            pa.array(np.diff(np.append(at, len(rows)))), pa.array(total((lengths[rows] > depth) & (shared[rows] <= depth))),
            pa.array(total(is_leaf[rows])), pa.array(total(saved)),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(total(ended))), pa.int32()), pa.array(convs[rows[ended]])),
        ], schema=NODE_PARTS))
        parents, parent_convs, parent_keys = rows[at], smallest, keys
    return pa.concat_tables(parts)


def _common_prefix(a: Column, b: Column) -> Column:
    """How many first elements two arrays share; -1 if either is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(differs.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(b)).cast("int")


def range_shards(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Conversations as turn ids and word counts, in shards that follow the order of the ids.

    ``before`` and ``after`` say how many turns a shard's first and last row share with the next row outside
    it, -1 where there is none. They come from two rows per shard.
    """
    turn_id = lambda t: F.greatest(F.xxhash64(t["role"], t["text"]), F.lit(int(PAD) + 1))
    rows = conversations.select("conv_id", F.transform("turns", turn_id).alias("ids"),
                                F.transform("turns", lambda t: F.size(words_of(t["text"]))).alias("words"))
    rows = write_and_reread(rows, "conversation-ids")
    turns = rows.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(turns / shard_turns))
    dealt = write_and_reread(rows.repartitionByRange(shards, "ids", "conv_id")
                                 .withColumn("shard", F.spark_partition_id()), "conversation-shards")
    row, by_shard = F.struct("ids", "conv_id"), Window.orderBy("shard")
    outer = dealt.groupBy("shard").agg(F.min(row)["ids"].alias("first"), F.max(row)["ids"].alias("last"))
    outer = outer.select("shard", _common_prefix(F.lag("last").over(by_shard), F.col("first")).alias("before"),
                         _common_prefix(F.lead("first").over(by_shard), F.col("last")).alias("after"))
    return dealt.join(F.broadcast(outer), "shard")  # three integers per shard


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie over ``conversations``, which hold ``conv_id`` and ``turns`` (role and text).

    Per node: ``conv_id``, its smallest member; ``depth``, the number of its turns; ``parent_conv_id``, the
    parent's smallest member, null for the root; ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    childless nodes in its subtree, itself included; ``saved_tokens``, the words that need not be stored or
    read again in its subtree because conversations share turns; ``ends``, the members without further turns,
    in ascending order. Conversations without turns are members of the root only. Equal conversations share
    all their nodes. Without conversations there is no node.
    """
    parts = range_shards(conversations, shard_turns).groupBy("shard").applyInArrow(shard_nodes, NODE_PARTS_DDL)
    parts = write_and_reread(parts, "trie-parts")
    pieces = F.sort_array(F.collect_list(F.struct("shard", "ends")))
    whole = parts.filter("key is not null").groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.flatten(F.transform(pieces, lambda p: p["ends"])).alias("ends"))
    whole = write_and_reread(whole.withColumn("parent_conv_id", F.lit(None).cast("bigint")), "trie-boundary")
    columns = ["depth", "conv_id", "parent_conv_id", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    nodes = parts.filter("key is null").select(*columns).union(whole.select(*columns))
    above = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_parent"))
    return nodes.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("whole_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", "ends")


def trie_digest(nodes: DataFrame) -> DataFrame:
    """The nodes with a digest in place of their ``ends``."""
    return nodes.withColumn("ends_sha256", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)).drop("ends")


def shared_opening_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations as they are stored."""
    return trie_digest(conversation_trie(gather_turns(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))))
