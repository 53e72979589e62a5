"""The conversation trie against one built conversation by conversation. All turns are made up for the test."""

import hashlib
import random

from paysift.llm import prefix_trie as pt


def plain_trie(conversations):
    """Rows by beginning, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for start, convs in members.items():
        below = [m for m in members if m[:len(start)] == start]
        children = [m for m in below if len(m) == len(start) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(start))))
        rows.append((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_plain_one(spark, monkeypatch):
    monkeypatch.setattr(pt, "COMPONENT", 4)
    monkeypatch.setattr(pt, "CHUNK_BITS", 2)
    rng = random.Random(8)
    roles, texts = ("user", "assistant", ""), ("", "hello", "how are you?", "désolé \U0001f600")
    conversations = {c: [(rng.choice(roles[:2]), rng.choice(texts)) for _ in range(rng.choice((0, 1, 2, 3, 5)))] for c in range(-3, 60)}
    conversations |= {c: [("user", "hello"), ("assistant", "hello"), ("user", "bye")] for c in range(100, 140)}   # many copies
    conversations[200] = [("user", f"turn {i}") for i in range(1500)]                                             # a very long one
    short = {c: t for c, t in conversations.items() if c != 200}
    turns = [(c, i, role or None, text or None, "x") for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    frame = spark.createDataFrame([*turns, (None, 1, "user", "nobody's", "x"), (999, 1, "user", "not listed", "x")],
                                  "conv_id long, turn int, role string, text string, node string")
    found = {tuple(r) for r in pt.conversation_trie(ids, frame).collect()}
    long_nodes = {r for r in found if r[0] == 200}
    assert len(long_nodes) == 1500 and {r[5] for r in long_nodes} == {1}
    expected = plain_trie({**short, 200: []})
    root, others = next(r for r in expected if r[1] == 0), {r for r in expected if r[1]}
    assert found - long_nodes - {r for r in found if r[1] == 0} == others
    assert next(r for r in found if r[1] == 0)[3:7] == (root[3], root[4] + 1, root[5] + 1, root[6])


def test_sums_of_a_chain_and_a_star():
    assert pt.subtree_sums([0, *range(4999)], [(1, 2)] * 5000) == [(5000 - i, 10_000 - 2 * i) for i in range(5000)]
    assert pt.subtree_sums([0] * 50, [(1, 0)] * 50) == [(50, 0)] + [(1, 0)] * 49


def test_no_turns_and_no_conversations(spark):
    ids, turns = spark.createDataFrame([(3,), (2,)], "conv_id long"), spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert [tuple(r) for r in pt.conversation_trie(ids, turns).collect()] == plain_trie({2: [], 3: []})
    assert pt.conversation_trie(ids.limit(0), turns).collect() == []
