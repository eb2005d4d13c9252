"""The trie against one built turn by turn in memory. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tidemark.llm import conversation_trie as trie


def made_up_conversations():
    r = random.Random(3)
    shared = [("user", f"turn {i}") for i in range(40)]
    told = {i: shared[: r.randint(0, 40)] + [(r.choice("ua"), r.choice("xyé")) for _ in range(r.randint(0, 4))] for i in range(120)}
    told |= {200 + i: [("user", "hello")] for i in range(60)} | {5000 * i: [("user", "hello")] for i in range(1, 9)}
    return told | {300: [], 301: [(None, None)], 302: [("", "")], 303: [("u", "ser")], 304: [("us", "er")]}


def expected_nodes(told):
    members = defaultdict(list)
    for c, turns in told.items():
        plain = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(plain) + 1):
            members[plain[:d]].append((c, len(plain) == d))
    rows = []
    for node, found in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in below if m}
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c, at_end in sorted(found) if at_end)
        rows.append((
            min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found),
            sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below), saved,
            sha256(ends.encode()).hexdigest() if ends else None,
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container_turns", [1, 60, 1_000_000])
def test_nodes_equal_those_of_a_trie_in_memory(spark, container_turns):
    told = made_up_conversations()
    rows = [(c, i, role, text, "x") for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(3)
    conversations = spark.createDataFrame([(c,) for c in told] + [(None,)], "conv_id long")
    paths = trie.conversation_paths(turns, conversations)
    nodes = trie.conversation_trie(paths, container_turns).join(trie.members_digest(paths), "node", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "members_sha256"]
    assert sorted(map(tuple, nodes.select(columns).collect()), key=str) == expected_nodes(told)


def test_odd_turns(spark):
    rows = [(1, None, "a", "first"), (1, 0, "b", "second"), (1, 0, "b", "second"), (None, 0, "c", "lost")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = trie.conversation_trie(trie.conversation_paths(turns)).collect()
    assert sorted((r.depth, r.n_convs, r.saved) for r in found) == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0)]
    assert trie.conversation_trie(trie.conversation_paths(turns.where("false"))).count() == 0
