"""Similar groups against comparing all pairs of sets."""

import random
import re

from ledgerloom.llm import clusters
from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.jaccard_join import keep_one_of_each, similar_groups


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def made_up_rows():
    r = random.Random(5)
    vocabulary = ["".join(r.choice("aeioustné") for _ in range(4)) for _ in range(400)]
    rows = []
    for doc in range(260):
        words = r.choices(vocabulary, k=r.choice([0, 1, 3, 4, 5, 6, 30, 100, 200]))
        if r.random() < 0.5 and rows:
            words = r.choice(rows)[1].split()
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                if words:
                    words[r.randrange(len(words))] = r.choice(vocabulary).upper()
        rows.append((doc, r.choice([" ", "\n", " \t"]).join(words)))
    r.shuffle(rows)
    return [*rows, (900, None), (901, " \n "), (902, "The same"), (903, "the SAME")]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(frame).collect())) == brute(rows)
    monkeypatch.setattr(clusters, "PART_SHINGLES", 300)  # blocks are dealt to many parts
    monkeypatch.setattr(clusters, "ANCHORS", 1)
    assert sorted(map(tuple, similar_groups(frame).collect())) == brute(rows)


def test_null_ids_repeated_rows_and_other_columns(spark):
    schema = "doc_id long, text string, node int, digest string, component_id int"
    assert similar_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e f", 1, "x", 2), (5, "a b c d e f", 1, "x", 2), (9, "A b c d e f", 3, None, None), (None, "a b c d e f", 4, "y", 1), (None, "z", 0, "", 0)]
    frame = spark.createDataFrame(rows, schema)
    got = sorted(map(tuple, similar_groups(frame).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (9, 2, 5), (None, 2, 5), (None, 1, None)], key=str)
    assert sorted(map(tuple, keep_one_of_each(frame).collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_components_of_a_long_path(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (102, 101), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}
