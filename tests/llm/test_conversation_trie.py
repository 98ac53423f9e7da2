"""The conversation trie against one built from all prefixes in Python. All turns are made up for the test."""

import random

import pytest

from emberscope.llm.conversation_trie import conversation_trie, gather_turns, trie_digest

CONVERSATIONS = "conv_id bigint, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {}
    for node in members:
        for depth in range(len(node) + 1):
            below.setdefault(node[:depth], []).append(node)
    children = {node: sum(len(b) == len(node) + 1 for b in below[node]) for node in members}
    length = {conv: len(turns) for conv, turns in conversations}
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1].split(" ")) if node and node[-1][1] else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                   sum(not children[b] for b in below[node]), sum(map(saved, below[node])),
                   tuple(sorted(c for c in convs if length[c] == len(node))))
                  for node, convs in members.items())


def made_up(count, longest, seed):
    draw = random.Random(seed)
    turn = lambda: ("user", draw.choice(["hello", "go on", "tell me more now", ""]))
    made = [(i, [turn() for _ in range(draw.randrange(longest))]) for i in range(count)]
    return made + [(count + i, list(draw.choice(made)[1])) for i in range(count)]


def nodes_of(spark, conversations, **options):
    found = conversation_trie(spark.createDataFrame(conversations, CONVERSATIONS), **options).collect()
    return sorted((*tuple(r)[:7], tuple(r.ends)) for r in found)


@pytest.mark.parametrize("count, longest, shard_turns", [(60, 5, 10), (150, 4, 100_000), (12, 90, 40)])
def test_nodes_equal_those_of_all_prefixes(spark, count, longest, shard_turns):
    conversations = made_up(count, longest, seed=count)
    assert nodes_of(spark, conversations, shard_turns=shard_turns) == plain_trie(conversations)


def test_equal_conversations_spread_over_shards(spark):
    conversations = [(i, [("user", "hi"), ("assistant", "hi there")]) for i in range(300)] + [(999, [("user", "hi")])]
    assert nodes_of(spark, conversations, shard_turns=20) == plain_trie(conversations)


def test_odd_tables(spark):
    assert nodes_of(spark, [(5, []), (4, [])]) == [(4, 0, None, 2, 0, 1, 0, (4, 5))]
    assert nodes_of(spark, []) == []
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "x"), (2, 3, "", "b")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id int, turn int, role string, text string, turns string")
    gathered = gather_turns(turns)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()} == {
        1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "b")]}
    digest = trie_digest(conversation_trie(gathered)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.saved_tokens) for r in digest] == [(0, 2, 1), (1, 2, 1), (2, 1, 0), (3, 1, 0)]
