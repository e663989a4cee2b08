"""Repeat removal against a brute-force scan of all 50-byte strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from ledgerloom.llm import suffix_dedup
from ledgerloom.llm.columns import unpack_all
from ledgerloom.llm.suffix_dedup import block_parts, equal_suffixes, removal_digest, remove_repeats, text_blocks
from ledgerloom.llm.words import Texts


def brute(rows, length=50):
    least = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key = data[i : i + length]
            least[key] = min(least.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if least[data[i : i + length]] < (float("inf") if doc is None else doc):
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows():
    """Random words, with copies, edited copies, shared passages and repetitive texts made up for the test."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("aeiourstlné") for _ in range(r.randint(1, 7)))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for doc in range(150):
        words = [word() for _ in range(r.randint(0, 120))]
        kind = r.random()
        if kind < 0.3 and rows:
            words = (r.choice(rows)[1] or "").split(" ")
            for _ in range(r.randint(0, 4)):
                words[r.randrange(len(words))] = word()
        elif kind < 0.5:
            words[10:10] = [passage[r.randint(0, 60) : r.randint(100, 200)]]
        rows.append((doc, " ".join(words)))
    r.shuffle(rows)
    return [*rows, (200, None), (201, ""), (202, "ab" * 90), (203, "b" + "ab" * 60), (204, "x" * 300), (205, "x" * 51), (None, passage), (7, rows[3][1]), rows[5], (206, "€" * 40), (207, "€" * 30)]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    got = removal_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(rows), key=str)


def test_common_phrases_are_split_without_loss(spark):
    r = random.Random(8)
    letters = lambda k: "".join(r.choices("abc", k=k))
    phrase, sides = "a common phrase of words ", [letters(34) for _ in range(12)]
    rows = made_up_rows()
    rows += [(1000 + k, letters(20) + r.choice(sides) + phrase * r.choice((1, 1, 2)) + r.choice(sides) + letters(9)) for k in range(300)]
    frame, want = spark.createDataFrame(rows, "doc_id long, text string"), sorted(brute(rows), key=str)
    for hot in (0, 50):
        assert sorted(map(tuple, removal_digest(frame, hot=hot).collect()), key=str) == want


def test_parts_of_equal_windows_have_equal_checksums():
    r, phrase = random.Random(9), b"sixteen bytes or more"
    groups = {}
    for _ in range(500):
        text = bytes(r.choices(b"ab", k=40)) + phrase + bytes(r.choices(b"ab", k=40))
        data = np.frombuffer(text, np.uint8)
        for start, count in zip(*text_blocks(Texts(0, data, np.array([0, len(data)])), 50)[3:], strict=True):
            block, seen = memoryview(text)[start : start + count + 49], []
            for a, b, key in block_parts(block, 50):
                seen += range(a, b - 49)
                for k in range(a, b - 49):
                    groups.setdefault(bytes(block[k : k + 50]), set()).add(key)
            assert seen == list(range(count))
    assert {len(keys) for keys in groups.values()} == {1}


def test_empty_table_and_other_columns(spark):
    schema = "doc_id long, text string, doc int, spans string, variant int"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    long = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, long, 5, "s", 6), (2, "new start " + long, 7, None, 8), (3, "short", None, "t", 9)], schema)
    got = {r["doc_id"]: tuple(r) for r in remove_repeats(rows).collect()}
    assert got == {1: (1, long, 5, "s", 6), 2: (2, "new start ", 7, None, 8), 3: (3, "short", None, "t", 9)}


def test_suffixes_with_equal_prefixes_are_neighbours():
    r = np.random.default_rng(1)
    data = r.integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = data[100:500] ^ (r.random(400) < 0.03)  # single low bits differ
    data[1000:1400] = data[200:600]
    data[2000:2300] = 97
    text = np.concatenate([data, np.zeros(64, np.uint8)])
    starts = np.arange(2900)
    order, at = equal_suffixes(text, starts, 50)
    groups = {frozenset(order[a:b].tolist()) for a, b in zip(at, [*at[1:], len(order)])}
    want = {}
    for s in starts.tolist():
        want.setdefault(text[s : s + 50].tobytes(), set()).add(s)
    assert groups == {frozenset(v) for v in want.values()}
    keys = [text[s : s + 50].tobytes() for s in order]
    assert keys == sorted(keys)


def test_blocks_are_equal_only_if_their_whole_hashes_are(monkeypatch):
    """Two blocks with a common smallest hash, whose other hashes differ in the lowest bit alone."""
    column = lambda *x: np.array(x, np.int64)
    found = (np.array([9, 9], np.uint64), np.array([2**63, 2**63 + 1], np.uint64), column(0, 1), column(0, 0), column(1, 1))
    monkeypatch.setattr(suffix_dedup, "text_blocks", lambda texts, length: found)
    docs = pa.RecordBatch.from_pydict({"doc": pa.array([1, 2], pa.int64()), "variant": pa.array([0, 0], pa.int32()), "text": ["a" * 50, "b" * 50]})
    sent = [b for b in suffix_dedup._find_blocks(50, 2)([docs]) if b.num_rows]
    met = [r for b in suffix_dedup._match_blocks(50, 2)(sent) for r in b.to_pylist()]
    assert [r for r in met if r["settled"] and len(unpack_all([r["data"]])[0])] == []
    assert sorted(d for r in met if not r["settled"] for d in unpack_all([r["data"]])[0]) == [1, 2]  # compared byte by byte
