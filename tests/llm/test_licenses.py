"""License notices in small texts made up for the test."""

import random
import re

from ledgerloom.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_in_any_dress(spark):
    r = random.Random(3)
    noise = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    rows, want = [], set()
    for k, (name, text) in enumerate(NOTICES):
        words = re.findall(r"\w+", text)
        for copy in range(6):
            doc = 10 * k + copy
            own = list(words)
            if copy > 2 and len(own) > 25:
                own[r.randrange(5)] = "changed"  # takes five shingles at most
            rows.append((doc, noise(copy * 7) + "\n" + r.choice([" ", ", ", "\n* "]).join(own).upper() + ". " + noise(copy * 5), "x"))
            want.add((doc, name))
    rows += [(900, noise(500), None), (901, "", None), (902, None, None), (903, "the License, Version 2.0 under Apache", None), (None, NOTICES[0][1], None)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert want | {(None, "Apache-2.0")} == {(g["doc_id"], g["license"]) for g in got}
    exact = [g for g in got if g["doc_id"] == 2]
    assert [(g["first_word"], g["n_words"], g["percent"]) for g in exact] == [(14, 8, 100)]


def test_containment_decides(spark):
    words = [f"w{i}" for i in range(44)]
    notice = [("X", " ".join(words))]  # forty shingles
    docs = [(1, " ".join(words[:34])), (2, " ".join(words[:33])), (3, " ".join(words[8:])), (4, " ".join(words) + " and " + " ".join(words))]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), notice).collect()
    assert sorted((g["doc_id"], g["percent"]) for g in got) == [(1, 75), (3, 80), (4, 100), (4, 100)]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), notice).collect() == []
