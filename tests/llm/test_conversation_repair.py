"""Cheapest repairs against trying all edits of short conversations. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from ledgerloom.llm.conversation_repair import _Conversation, repair_conversations, summarise_repairs

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "xylophone", "": ""}


def brute(turns):
    """(cost, letters, repaired text) over every sequence of edits with at most two inserts in a place."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    inserts = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    best = None
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, letters, out = 0, "", []
            for k in range(len(turns) + 1):
                for role in added[k]:
                    cost, letters = cost + 2, letters + "I"
                    out.append((ROLES[role], ""))
                if k < len(turns):
                    edit, (role, text) = edits[k], turns[k]
                    letters += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit != "D" and faults[k] == "truncated")
                    if edit != "D":
                        out.append((ROLES[edit[1]] if edit[0] == "R" else role, text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                found = (cost, letters, "\n".join(f"{r}:{t}" for r, t in out))
                best = min(best or found, found)
    return best


def test_repairs_match_trying_everything(spark):
    r = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? "]
    talks = {c: [(ROLES[r.choice("suuaaax" if c % 3 else "ua")] if r.random() > 0.05 else "", r.choice(texts)) for _ in range(r.randrange(5))] for c in range(150)}
    rows = [(c, k, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)] + [(c, None, None, None) for c, turns in talks.items() if not turns]
    r.shuffle(rows)
    got = {row.conv_id: row for row in summarise_repairs(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        cost, letters, text = brute(turns)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), turns


def test_settled_edits_equal_those_found_at_once(monkeypatch):
    r = random.Random(8)
    for _ in range(60):
        turns = [(k, ROLES[r.choice("suaua")], r.choice(["Well.", "cut off", ""]), r.random() < 0.1) for k in range(90)]
        found = []
        for block in (4, 10_000):
            monkeypatch.setattr("ledgerloom.llm.conversation_repair.BLOCK", block)
            talk = _Conversation(1)
            found.append([edit for t in turns for edit in talk.add(*t)] + talk.settle(True))
        assert found[0] == found[1]


def test_long_conversation_leaves_memory():
    talk, most = _Conversation(1), 0
    for k in range(20_000):
        talk.add(k, "user" if k % 2 else "assistant", "Fine.", False)
        most = max(most, len(talk.open))
    assert most < 200


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, step int, fault string"
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], schema))).collect() == []
    rows = [
        (1, None, "user", "Hello.", 1, "x"), (1, 5, "assistant", "Hi.", 1, "x"), (1, 2, "user", "Hello.", 1, "x"), (1, 2, "user", "Hello.", 1, "x"),
        (2, None, None, None, None, None), (None, 1, "user", None, 0, ""), (3, 1, None, "Who?", 0, ""),
    ]
    got = {r.conv_id: tuple(r)[1:8] for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    # Columns: gaps, blank, duplicate, truncated, illegal, cost, audit.
    assert got == {1: (2, 0, 2, 0, 2, 6, "KDDK"), 2: (0, 0, 0, 0, 0, 0, ""), None: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 3, "D")}
