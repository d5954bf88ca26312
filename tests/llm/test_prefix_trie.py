"""The prefix trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

from accountlens.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string, depth int, path string"


def plain_trie(turns, ids):
    conversations = {c: [] for c in ids if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [t[2:] for t in sorted(v)] for c, v in conversations.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, v in conversations.items():
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(
                 str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()]


def assert_same(spark, turns, ids=None, **options):
    frame = spark.createDataFrame([(*t, 1, "x") for t in turns], TURN)
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = [tuple(r) for r in prefix_trie(frame, named, **options).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(turns, ids or []), key=str)


def test_random_conversations_in_small_blocks(spark):
    # Invented turns over few different texts, so that many conversations begin alike.
    pick = random.Random(5)
    turns = [(c, t, pick.choice(("user", "assistant")) if t > 2 else "user", "word " * pick.randint(0, 2) + pick.choice("ab"))
             for c in range(600) for t in range(pick.randint(1, 9))]
    assert_same(spark, turns, block_turns=100)


def test_odd_conversations(spark):
    # Made-up turns: equal conversations, null fields, tied and repeated turns, a long one, some without turns.
    turns = [(c, t, "user", f"turn {t}") for c in range(5000, 5900) for t in range(3)]
    turns += [(1, None, "user", "first"), (1, 0, None, None), (2, 1, "b", "x"), (2, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x"),
              (None, 1, "user", "nobody's"), *[(4, t, "user", str(t)) for t in range(1500)]]
    assert_same(spark, turns, [1, 7, 8, None, 8])


def test_no_conversations(spark):
    assert_same(spark, [])
