"""The trie of conversation beginnings against a walk over all of them."""

import collections
import hashlib
import random

from mostrador.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, name string, depth int"


def expected_nodes(conversations):
    """Node values by (smallest member, depth), from each conversation's turns."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1] if node else "")
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(convs), len(node)] = (parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return found


def nodes(frame):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in frame.collect()}


def test_nodes_equal_a_walk_over_all_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_MEMBERS", 3)
    rng = random.Random(2)
    # Made-up chats: few distinct turns, so that many begin alike; null and
    # repeated turns, a null id, and one conversation that is very long.
    rows = [(None, 0, "user", "lost", "x", 9)]
    conversations = {}
    for conv in range(60):
        turns = [(rng.choice(["user", None]), rng.choice(["hi", "ho", None, "é" * 5])) for _ in range(rng.choice([1, 2, 3, 4, 5, 8]))]
        if conv % 3 == 0:
            turns = [("user", "hi")] * (1 + conv % 2)
        if conv == 50:
            turns = [("user", str(i % 7)) for i in range(70)]
        rows += [(conv, i or None, *turn, "x", 9) for i, turn in enumerate(turns)]
        conversations[conv] = [(role or "", text or "") for role, text in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert nodes(conversation_trie.prefix_trie(table)) == expected_nodes(conversations)
    further = spark.createDataFrame([(3,), (99,), (None,)], "conv_id bigint")
    assert nodes(conversation_trie.prefix_trie(table, further)) == expected_nodes(conversations | {99: []})


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
