"""Tiling against a plain greedy search, and leaks in small documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerloom.llm.decontamination import Seeds, Side, _leaks, drop_leaks, find_leaks, tiles


def plain_tiling(text, item, least=5):
    """Repeatedly mark the longest common run of unmarked words."""
    free_text, free_item, total = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return sorted(total)
        total.append((j, i, n))
        free_item[i : i + n] = free_text[j : j + n] = [False] * n


def test_tiles_match_a_plain_search():
    r = random.Random(4)
    for _ in range(60):
        item = r.choices("abcdefgh", k=r.randint(5, 30))
        text = r.choices("abcdefgh", k=10)
        for _ in range(3):
            a = r.randrange(len(item))
            text += item[a : a + r.randint(3, 15)] + r.choices("xyz", k=r.randint(0, 2))
        text_side, item_side = (Side(Seeds([" ".join(words)]).words[0], np.arange(len(words))) for words in (text, item))
        assert sorted(tiles(text_side, item_side)) == plain_tiling(text, item)


def test_repetitive_texts_take_little_memory():
    # 200 equal words meet 60,000 such words at 12 million pairs of places
    seeds, column = Seeds(["again " * 200, "again and " * 100]), pa.array(["again " * 60_000, "and again " * 30_000, "again " * 149])
    tracemalloc.start()
    found = [(text, item, covered) for text, item, _, covered, _ in _leaks(seeds, column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 200), (1, 1, 200)]
    assert peak < 100_000_000


def test_reordered_passages_are_found(spark):
    r = np.random.default_rng(1)
    words = [f"w{i}" for i in r.permutation(4000)]
    item = words[:40]
    noise = lambda k: " ".join(words[1000 + 100 * k : 1080 + 100 * k])
    docs = [
        (1, noise(1) + "\n" + " ".join(item).upper() + " " + noise(2)),
        (2, " ".join(item[20:] + words[500:510] + item[:20])),  # halves swapped
        (3, " ".join(item[:25])),  # too little
        (4, " ".join(r.permutation(item))),  # the words alone prove nothing
        (5, noise(3)), (6, ""), (7, None), (None, " ".join(item)),
    ]
    frame = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None), (13, "")], "item_id long, text string")
    got = find_leaks(frame, bench).collect()
    assert {(g["doc_id"], g["item_id"]) for g in got} == {(1, 10), (2, 10), (None, 10)}
    assert next([tuple(t) for t in g["tiles"]] for g in got if g["doc_id"] == 2) == [(0, 20, 20), (30, 0, 20)]
    again = frame.union(spark.createDataFrame([(1, noise(6), 9), (None, noise(7), 9)], frame.schema))  # ids of leaks, without leaks
    kept = sorted(((d["doc_id"], d["text"]) for d in drop_leaks(again, bench).collect()), key=str)
    assert kept == sorted([*docs[2:7], (1, noise(6)), (None, noise(7))], key=str)
    assert find_leaks(frame, bench.limit(0)).collect() == find_leaks(frame.limit(0), bench).collect() == []
