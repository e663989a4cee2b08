"""Quality rules for documents, and verdicts on the hosts they come from.

Four rules judge each text: too few words, repeated three-word windows, symbols, and
repeated lines. Their failures are added up by host. A host with few documents says little
about itself, so its failure rate is shrunk towards that of all documents by a beta prior, fitted
to the failures and documents of all hosts. Where the shrunk rate of any rule is above ``MOST_FAILED``, the
host is rejected, and with it all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import SPACE, RangeHashes, Texts, blocks, find_words, mix, window_hashes
from ledgerloom.session import shared_dir

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
MOST_SYMBOLS = 10  # for each hundred words
MOST_REPEATED_LINES = 30  # percent of the lines
MOST_FAILED = 0.5
RULES = ("base", "symbols", "lines")
# Rejected hosts up to this number (a few MB) are sent to all tasks; more are joined.
BROADCAST_HOSTS = 50_000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys; for each, whether it is equal to the one before and to a neighbour."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return again, any_


def measure(texts: Texts) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    data, bounds = texts.data, texts.bounds
    n, salt = len(texts), np.uint64(0x9E3779B97F4A7C15)
    inside = ~SPACE[data]
    hashes = RangeHashes(data)
    words = find_words(texts, False, hashes)
    text = words.text_of()

    repeated = np.zeros(len(text), bool)
    if len(text) >= 3:
        whole = np.flatnonzero(text[2:] == text[:-2])
        _, twice = _repeats(mix(window_hashes(words.hashes, 3)[whole] + text[whole].astype(np.uint64) * salt))
        for k in range(3):
            repeated[whole[twice] + k] = True

    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.append(bounds[:-1], breaks + 1)), np.sort(np.append(breaks, bounds[1:]))
    line_text = np.repeat(np.arange(n), 1 + np.diff(np.searchsorted(breaks, bounds)))
    filled = np.append(0, np.cumsum(inside))
    line = np.flatnonzero(filled[ends] > filled[starts])
    again, _ = _repeats(mix(hashes(starts[line], ends[line]) + line_text[line].astype(np.uint64) * salt))
    count = lambda owners: np.bincount(owners, minlength=n).astype(np.int64)
    return [
        np.diff(words.bounds).astype(np.int64), texts.per_text(inside & ((data & 0xC0) != 0x80)), texts.per_text(SYMBOLS[data]),
        count(line_text[line][again]), count(text[repeated]), count(line_text[line]),
    ]


def _counts(column: pa.Array) -> list[np.ndarray]:
    found = [measure(texts) for texts in blocks(column)]
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(COUNTS)


def _base_failed(n_words, n_repeat_words):
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), *map(pa.array, counts)], ["doc_id", "source", *COUNTS])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the counts of each text and the rules that it fails."""
    schema = "doc_id long, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(_measured, schema)
    return rows.withColumns({
        "base_failed": _base_failed(F.col("n_words"), F.col("n_repeat_words")),
        "symbols_failed": 100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "lines_failed": 100 * F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"),
    })


def prior(hosts: int, docs: int, failed: int, spread: float) -> tuple[float, float]:
    """Mean and weight of the beta prior of a rule; ``spread`` is the sum of failures**2 / documents over hosts.

    If hosts had one rate, the spread beyond the mean would be ``hosts - 1`` times the variance
    of one document. Its surplus gives the correlation of documents of a host.
    """
    mean = failed / docs if docs else 0.0
    if not 0 < mean < 1 or docs <= hosts:
        return mean, 1000.0
    beyond = (spread - failed * mean) / (mean * (1 - mean)) - (hosts - 1)
    correlation = beyond / (docs - hosts)
    return mean, min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_verdicts(rows: DataFrame) -> DataFrame:
    """Per host: its documents, the shrunk failure rate of each rule, and ``rejected``.

    The prior of a rule has the failure rate of all documents as its mean. It weighs as many
    documents as fits how much hosts differ beyond what chance does to small ones: one at
    least, and a thousand where they don't differ or no host has two documents. A null
    source is a host too.
    """
    failures = {r: F.sum(F.col(f"{r}_failed").cast("long")) for r in RULES}
    hosts = rows.groupBy("source").agg(F.count("*").alias("n_docs"), *(c.alias(r) for r, c in failures.items())).checkpoint()
    sums = [f.alias(f"{r}_{name}") for r in RULES for name, f in (("failed", F.sum(r)), ("spread", F.sum(F.col(r) * F.col(r) / F.col("n_docs"))))]
    found = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), *sums).first()
    shrunk = {}
    for r in RULES:
        mean, weight = prior(found["hosts"], found["docs"] or 0, found[f"{r}_failed"] or 0, found[f"{r}_spread"] or 0.0)
        shrunk[f"{r}_rate"] = (F.col(r) + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    judged = hosts.withColumns(shrunk)
    return judged.withColumn("rejected", F.greatest(*shrunk) > MOST_FAILED)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of each document, ``base_failed``, and ``kept`` with the verdict on its host."""
    shared_dir(docs.sparkSession)
    rows = measured(docs).checkpoint()
    hosts = host_verdicts(rows).select(F.col("source").alias("host"), "rejected")
    judged = rows.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).drop("host")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail the base rules or come from rejected hosts."""
    shared_dir(docs.sparkSession)
    rejected = host_verdicts(measured(docs)).where("rejected").select(F.coalesce("source", F.lit("")).alias("host"), F.col("source").isNull().alias("none")).checkpoint()

    def passing(batches):
        for batch in batches:
            counts = dict(zip(COUNTS, _counts(batch.column("text")), strict=True))
            yield batch.filter(pa.array(~_base_failed(counts["n_words"], counts["n_repeat_words"])))

    good = docs.mapInArrow(passing, docs.schema)
    if rejected.count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    source = good["source"].cast("string")
    same = (F.coalesce(source, F.lit("")) == rejected["host"]) & (source.isNull() == rejected["none"])
    return good.join(rejected, same, "left_anti")
