"""The conversation prefix tree against a brute-force version. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from taxiflow.llm import conversation_tree as tree

TURN = "conv_id bigint, turn bigint, role string, text string"


def brute_force(paths):
    """Nodes of ``{conv_id: ((role, text), ...)}`` as rows of the operator."""
    members, children, ends, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(list), {}, {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()}


def found(df):
    rows = [tuple(r) for r in df.select(tree._NODE).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_tree_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tree, "CHUNK_IDS", 7)
    choice = random.Random(3)
    paths = {c: tuple((choice.choice(["user", "tool"]), choice.choice(["é", "yes", ""])) for _ in range(choice.randrange(6))) for c in range(300)}
    paths |= {c: (("user", "Hello"),) for c in range(300, 500)}
    paths |= {c: (("user", "Hello"), *((("bot", "again"),) * 200), ("user", str(c % 3))) for c in range(500, 520)}
    turns = [(c, i, *turn) for c, path in paths.items() for i, turn in enumerate(path)]
    choice.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    assert found(tree.conversation_tree(spark.createDataFrame(turns, TURN), ids)) == brute_force(paths)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (3, 0, "user", "twice"),
            (3, 0, "user", "twice"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURN).selectExpr("*", "1 AS depth", "'x' AS path", "2 AS n_convs")
    opening = (("user", "first"), ("", ""))
    assert found(tree.conversation_tree(turns)) == brute_force({1: opening, 2: opening, 3: (("user", "twice"),) * 2})
    assert found(tree.conversation_tree(turns.where("false"))) == set()
