"""The prefix tree of conversations against a plain version, on turns made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from skyroutes.llm import conversations
from skyroutes.llm.tries import DoubleArrayTrie


def plain_tree(turns):
    """Rows of the tree for a dict of conversation id to list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
        ends[tuple(said)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, of in members.items())


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[:2], row[3:]))


@pytest.mark.parametrize("turns_per_trie", [1, 7, 100_000])
def test_the_tree_equals_the_plain_version_however_it_is_cut(spark, turns_per_trie):
    pick = random.Random(turns_per_trie)
    said = {c - 20: [("user" if d % 2 else "bot", "é" * pick.randrange(4)) for d in range(pick.choice([0, 1, 2, 3, 3, 6, 40]))]
            for c in range(300)}
    said |= {c: [("user", "same"), ("bot", "answer")] for c in range(10_000, 22_000, 40)}
    table = spark.createDataFrame([(c, d, *turn) for c, turns in said.items() for d, turn in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    given = spark.createDataFrame([(c,) for c in said], "conv_id long").join(conversations.conversations_of(table), "conv_id", "left")
    got = conversations.prefix_tree(given, turns_per_trie).collect()
    assert in_order(got) == in_order(plain_tree(said))


def test_odd_turns_have_defined_places(spark):
    rows = [(1, None, "user", None, "x"), (1, 0, None, "b", "x"), (1, 0, None, "b", "x"), (2, 5, "user", "", "y"),
            (None, 1, "user", "lost", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = conversations.prefix_tree(conversations.conversations_of(table)).collect()
    assert in_order(got) == in_order(plain_tree({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]}))
    assert conversations.prefix_tree(conversations.conversations_of(table.limit(0))).count() == 0


def test_every_sequence_is_found_again_in_the_double_array():
    pick = random.Random(4)
    sequences = sorted({bytes(pick.choices(b"abcdefgh", k=2 * pick.randrange(8))) for _ in range(3000)})
    trie = DoubleArrayTrie(sequences, 2)
    ids = {record: i for i, record in enumerate(sorted({s[i:i + 2] for s in sequences for i in range(0, len(s), 2)}))}
    ends = []
    for number, sequence in enumerate(sequences):
        node = 0
        for at in range(0, len(sequence), 2):
            child = trie.base[node] + ids[sequence[at:at + 2]]
            assert trie.check[child] == node
            node = child
        ends.append(node)
        assert trie.walk(number)[-1] == node == trie.ends[number]
    assert len(set(ends)) == len(sequences)
