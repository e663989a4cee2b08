"""Near copies against comparing all pairs of sets. All texts are made up."""

import random
import re

import numpy as np

from ledgerloom.llm import clusters, hyperminhash
from ledgerloom.llm.hyperminhash import estimate, near_copies, registers
from ledgerloom.llm.words import mix


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


def made_up_rows(n):
    r = random.Random(6)
    vocabulary = ["".join(r.choice("aeioustné") for _ in range(4)) for _ in range(300)]
    rows = []
    for doc in range(n):
        words = r.choices(vocabulary, k=r.choice([0, 1, 2, 3, 9, 30, 100, 200]))
        if r.random() < 0.7 and rows:
            words = r.choice(rows)[1].split()
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                if words:
                    words[r.randrange(len(words))] = r.choice(vocabulary).upper()
        rows.append((doc, r.choice([" ", "\n", " \t"]).join(words)))
    r.shuffle(rows)
    return [*rows, (9000, None), (9001, " \n "), (9002, "The same"), (9003, "the SAME")]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows(400)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copies(frame).collect())) == brute(rows)
    monkeypatch.setattr(clusters, "PART_SHINGLES", 300)  # blocks are dealt to many parts
    monkeypatch.setattr(clusters, "ANCHORS", 1)
    assert sorted(map(tuple, near_copies(frame).collect())) == brute(rows)


def test_estimates_are_close():
    r = np.random.default_rng(4)
    for shared in (0, 300, 800, 990):
        values = mix(r.integers(0, 2**63, 2000 - shared).astype(np.uint64))
        one, two = values[:1000], values[1000 - shared :]
        a, b = registers([np.sort(one), np.sort(two)])
        assert abs(estimate(a, b[None], 1000, np.array([1000]))[0] - shared / (2000 - shared)) < 0.2


def test_sets_with_little_in_common_form_no_block(spark):
    r = random.Random(1)
    common = [f"c{k}" for k in range(60)]
    rows = [(doc, " ".join([*(f"w{r.random()}" for _ in range(150)), *common])) for doc in range(800)]
    sets = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(hyperminhash._describe, "node long, n_shingles long, digest binary, registers binary")
    placed = hyperminhash._blocks(sets.drop("digest"))
    sizes = [row["count"] for row in placed.groupBy("block").count().collect()]
    assert max(sizes, default=0) < 40


def test_odd_rows(spark):
    schema = "doc_id long, text string, node int, digest string, component_id int, block int"
    assert near_copies(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d", 1, "x", 2, 0), (5, "a b c d", 1, "x", 2, 0), (9, "A b c d", 3, None, None, 0), (None, "a b c d", 4, "y", 1, 0), (None, "z", 0, "", 0, 0)]
    got = sorted(map(tuple, near_copies(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(5, 3, 5, True), (5, 3, 5, True), (9, 3, 5, False), (None, 3, 5, False), (None, 1, None, True)], key=str)


def test_ties_of_a_large_group_are_few():
    r = np.random.default_rng(9)
    core = mix(np.arange(1, 400).astype(np.uint64))
    sets = [np.sort(np.concatenate((r.choice(core, 350, replace=False), mix(r.integers(0, 2**62, 20).astype(np.uint64))))) for _ in range(600)]
    described = hyperminhash.pa.RecordBatch.from_pydict({"node": range(600), "registers": [row.tobytes() for row in registers(sets)]})
    bands = hyperminhash.pa.Table.from_batches(list(hyperminhash._bands([described]))).sort_by([("key", "ascending"), ("node", "ascending")])
    for batch_size in (997, 10**6):  # also where a key goes on in the next batch
        ties = [pair for batch in clusters._ties(0.8, 0.37)(bands.combine_chunks().to_batches(batch_size)) for pair in zip(*batch.to_pydict().values(), strict=True)]
        assert len(ties) < bands.num_rows
        group = list(range(600))
        for a, b in ties:
            group = [group[b] if g == group[a] else g for g in group]
        assert len(set(group)) == 1
