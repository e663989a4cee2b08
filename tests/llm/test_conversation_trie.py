"""Tries against building every text. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerloom.llm.conversation_trie import EMPTY, combine, prefix_trie


def brute(turns, forks):
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    base = {c: (b, shared) for c, b, shared in forks}
    full = {c: talks.get(b, [])[:shared] + talks.get(c, [])[shared:] for c in {*talks, *base} for b, shared in [base.get(c, (c, 0))]}
    nodes = defaultdict(list)
    for c, said in full.items():
        for d in range(len(said) + 1):
            nodes[tuple(said[:d])].append(c)
    rows = []
    for node, members in nodes.items():
        under = [n for n in nodes if n[: len(node)] == node]
        has_child = {n[:-1] for n in nodes if n}
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in sorted(members) if len(full[c]) == len(node))
        rows.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(n[:-1] == node for n in nodes if n),
            sum(n not in has_child for n in under), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


def test_trie_matches_full_texts(spark):
    r = random.Random(2)
    said = [("user", "Hi"), ("assistant", "Hello é"), ("user", ""), (None, "Bye 😀"), ("user", None)]
    turns = [(c, k if r.random() > 0.1 or k else None, *r.choice(said[: 2 + c % 4])) for c in range(120) for k in range(r.randrange(1, 8))]
    turns += [(500, k, "user", f"turn {k}") for k in range(300)] + [(501, k, "user", f"turn {min(k, 200)}") for k in range(250)]
    forks = [(c, c - c % 10, r.randrange(6)) for c in range(125)] + [(700, 999, 3)]
    r.shuffle(turns)
    got = prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), spark.createDataFrame(forks, "conv_id long, base_id long, shared int"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == brute(turns, forks)


def test_fingerprints_combine():
    a, b, c = 3, 5, 7
    one = combine(combine(a, b, 1), c, 1)
    assert one == combine(a, combine(b, c, 1), 2)
    assert combine(0, a, 1) == a and int.from_bytes(EMPTY) == 0


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "x", 1, "y")], [(4, None, None, None, None, None), (4, None, None, None, 3, "n")]])
def test_odd_rows(spark, rows):
    schema = "conv_id long, turn long, role string, text string, depth int, node string"
    got = prefix_trie(spark.createDataFrame(rows, schema), spark.createDataFrame([], "conv_id long, base_id long, shared int"))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got.collect()) == ([(4, 0, 1), (4, 1, 1), (4, 2, 1)] if rows and rows[0][0] else [])
