"""Rule counts against a plain count in Python, and host verdicts on worked cases."""

import random
import re
from collections import Counter

from ledgerloom.llm.quality import judge_documents, keep_good, prior

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(hit)


def test_counts_match_plain_python(spark):
    r = random.Random(2)
    rows = [(i, "".join(r.choices(["a", "b", "é", "€", "# ", " ", "\n", "\t", "<|", "ab c d\n"], k=r.randint(0, 300))), f"s{i % 3}") for i in range(300)]
    rows += [(300, None, "s0"), (301, "", None), (302, "\n\n", "s1"), (302, "\n\n", "s1"), (None, "x", "s1")]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(((g["doc_id"], *(g[c] for c in names)) for g in got), key=str) == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)
    assert all(g["base_failed"] == (g["n_words"] < 50 or 100 * g["n_repeat_words"] > 50 * g["n_words"]) for g in got)


def test_hosts_are_judged_by_shrunk_rates(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine", 1) for i in range(40)] + [(100 + i, "spam" if i % 10 else good, "bad", 1) for i in range(40)]
    rows += [(200, "few words", "single", 1), (201, good, None, 1)]  # one failure proves nothing about a host
    rows += [(300 + i, good if i else "short", f"h{i % 4}", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    want = {r[0] for r in rows if r[2] != "bad" and r[1] == good}
    assert {r["doc_id"] for r in judge_documents(docs).where("kept").collect()} == want
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == want
    assert keep_good(docs.limit(0)).collect() == judge_documents(docs.limit(0)).collect() == []


def test_hosts_of_one_document_are_not_judged_by_it(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good + " #######" * (i % 10 == 0), f"host{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert judge_documents(docs).where("kept").count() == 300


def test_prior_fits_how_much_hosts_differ():
    r = random.Random(4)
    for weight in (3, 30):
        hosts = [(n, r.betavariate(0.2 * weight, 0.8 * weight)) for n in r.choices([1, 2, 5, 40], k=20_000)]
        hosts = [(n, sum(r.random() < rate for _ in range(n))) for n, rate in hosts]
        mean, found = prior(len(hosts), sum(n for n, _ in hosts), sum(k for _, k in hosts), sum(k * k / n for n, k in hosts))
        assert abs(mean - 0.2) < 0.02 and 0.8 * weight < found < 1.25 * weight
