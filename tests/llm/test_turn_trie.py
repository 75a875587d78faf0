"""The conversation trie against one built turn by turn; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from wayfarer.llm import jobs, turn_trie


def expected(conversations):
    """The rows of the trie, from a walk along every conversation."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for prefix in nodes:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def totals(prefix):
        below = [totals(child) for child in children.get(prefix, [])]
        own = (len(nodes[prefix]) - 1) * (len(prefix[-1][1].split()) if prefix else 0)
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    rows = set()
    for prefix, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        rows.add((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None,
                  len(members), len(children.get(prefix, [])), *totals(prefix),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_conversations(longest, n=60):
    draw = random.Random(longest)
    told = [("user", "hello there"), ("user", "hello  there again"), ("assistant", ""), ("", "yes")]
    base = draw.choices(told, k=longest)
    out = {}
    for conv in draw.sample(range(-5, 500), n):
        shared = draw.randint(0, longest)
        out[conv] = base[:shared] + draw.choices(told, k=draw.randint(0, 2))
    return out


@pytest.mark.parametrize("longest,frequent", [(1, 10_000), (6, 2), (21, 10_000)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, longest, frequent):
    monkeypatch.setattr(turn_trie, "FREQUENT", frequent)
    conversations = made_conversations(longest)
    rows = [(c, i * 3, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "left out", "x")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string")
    convs = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = [tuple(r) for r in jobs.conversation_prefixes(turns, convs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_turns_are_numbered_in_order_whatever_their_numbers(spark):
    rows = [(1, 5, "b", "z"), (1, None, None, None), (1, 5, "a", "z"), (1, 5, "a", "z"), (2, 0, "a", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = turn_trie.numbered_turns(turns.repartition(3)).orderBy("conv", "at").collect()
    assert [tuple(r) for r in found] == [
        (1, 0, "", ""), (1, 1, "a", "z"), (1, 2, "a", "z"), (1, 3, "b", "z"), (2, 0, "a", "")]


def test_without_turns_there_is_no_node_or_only_the_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.conversation_prefixes(turns).count() == 0
    convs = spark.createDataFrame([(3,), (3,), (10,)], "conv_id long")
    row = jobs.conversation_prefixes(turns, convs).first()
    assert tuple(row)[:7] == (3, 0, None, 2, 0, 1, 0)
    assert row.ends_sha256 == hashlib.sha256(b"3,10").hexdigest()
