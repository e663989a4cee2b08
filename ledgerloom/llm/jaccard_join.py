"""Join of documents whose word shingles overlap, by trees of signatures.

The set of a document holds its distinct five-word shingles (fewer words: all of them as
one). Two documents are linked when 100 * intersection >= 75 * union. The join runs on
distinct sets, so any number of equal texts costs as much as one:

1. Blocking: sets that share one of 40 triples of minimum hashes may be similar. Sets at
   the threshold miss each other in one of three billion cases, closer ones more rarely.
   Codes of the hashes tell chance meetings from likely ones before they are tied. Tied
   sets form a block; a large one is dealt to several tasks.
2. In a block, the sets sorted by size are the leaves of a tree. A node holds the OR of the
   token bitmaps below it and the range of set sizes. Both sides of the join walk down the
   tree together and leave a pair of nodes when its largest possible overlap is too small,
   or when all its sets are connected already. Sets that remain are intersected exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.clusters import CODE_COLUMNS, codes, links_in_blocks, placed_in_blocks, tied_sets
from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.skew import join_hot
from ledgerloom.llm.words import blocks, mix, shingle_sets
from ledgerloom.session import shared_dir

WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 3
# Of a leader's codes; the gap is that of two sets at the threshold, and five times its usual error.
FOLLOW, TIE = 0.85, 0.35
BITS = 4096
LEAF = 16

_seeds = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key for each band of minimum hashes, and the codes of the hashes."""
    low = np.full(len(_seeds), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024]
        np.minimum(low, (_seeds[:, None] * part[None, :]).min(axis=1), out=low)
    rows = low.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64), codes(mix(low)[None])[0]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys, described = [], [], [], []
        for texts in blocks(batch.column("text")):
            for shingles in shingle_sets(texts, WORDS):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                key, code = band_keys(shingles) if len(shingles) else (np.zeros(0, np.int64), np.zeros(4, np.int64))
                keys.append(key)
                described.append(code)
        lengths = np.cumsum([0, *map(len, keys)])
        values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values)),
             *map(pa.array, np.array(described, np.int64).reshape(-1, 4).T)],
            ["doc_id", "n_shingles", "digest", "keys", *CODE_COLUMNS],
        )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Swap the text for its shingles."""
    for batch in batches:
        sets = [s.tobytes() for texts in blocks(batch.column("text")) for s in shingle_sets(texts, WORDS)]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])


@dataclass
class Node:
    """A range of the sets of a block, with what bounds their overlap with others."""

    first: int
    last: int
    least: int
    most: int
    bits: np.ndarray
    surplus: int  # most tokens of a set beyond its distinct bits
    below: list[Node]


class SignatureTree:
    """Sets sorted by size, under nodes of OR-combined bitmaps."""

    def __init__(self, sets: list[np.ndarray], groups: list[int], visits: np.ndarray):
        self.sets, self.visits = sets, visits
        self.sizes = np.array([len(s) for s in sets])
        self.bits = np.zeros((len(sets), BITS // 64), np.uint64)
        for row, s in zip(self.bits, sets, strict=True):
            place = s % np.uint64(BITS)
            np.bitwise_or.at(row, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        self.surplus = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        level = [self._node(a, min(a + LEAF, len(sets)), []) for a in range(0, len(sets), LEAF)]
        while len(level) > 1:
            level = [self._node(part[0].first, part[-1].last, part) for part in (level[k : k + 4] for k in range(0, len(level), 4))]
        self.root = level[0]
        first: dict[int, int] = {}
        self.parent = [first.setdefault(group, k) for k, group in enumerate(groups)]

    def _node(self, first: int, last: int, below: list[Node]) -> Node:
        bits = np.bitwise_or.reduce([n.bits for n in below] if below else self.bits[first:last], axis=0)
        return Node(first, last, int(self.sizes[first]), int(self.sizes[last - 1]), bits, int(self.surplus[first:last].max()), below)

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def _may_link(self, a: Node, b: Node) -> bool:
        if 100 * a.most < PERCENT * b.least or 100 * b.most < PERCENT * a.least:
            return False
        shared = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.surplus, b.surplus)
        # The union is as large as the larger set at least.
        return 100 * shared >= PERCENT * max(a.least, b.least)

    def join(self) -> list[tuple[int, int, int]]:
        """Links that connect what is connected: (set, set, size of the intersection)."""
        links, pairs = [], [(self.root, self.root)]
        while pairs:
            a, b = pairs.pop()
            if not self._may_link(a, b):
                continue
            if a.below:
                pairs += [(x, y) for i, x in enumerate(a.below) for y in (b.below[i:] if a is b else b.below or [b])]
            elif b.below:
                pairs += [(a, y) for y in b.below]
            else:
                links += self._join_leaves(a, b)
        return links

    def _join_leaves(self, a: Node, b: Node) -> Iterator[tuple[int, int, int]]:
        others = np.arange(b.first, b.last)
        roots = np.array([self.find(y) for y in others])
        for x in range(a.first, a.last):
            root = self.find(x)
            size = self.sizes[x]
            larger, smaller = np.maximum(size, self.sizes[others]), np.minimum(size, self.sizes[others])
            shared = np.bitwise_count(self.bits[x] & self.bits[others]).sum(axis=1, dtype=np.int64) + np.minimum(self.surplus[x], self.surplus[others])
            shared = np.minimum(shared, smaller)
            for k in np.flatnonzero((roots != root) & (self.visits[x] | self.visits[others]) & (others > x if a is b else True) & (100 * shared >= PERCENT * (larger + smaller - shared))):
                if roots[k] == root:
                    continue
                both = np.concatenate((self.sets[x], self.sets[others[k]]))
                both.sort()
                shared_exactly = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared_exactly >= PERCENT * (len(both) - shared_exactly):
                    old = roots[k]
                    self.parent[old] = root
                    roots[roots == old] = root
                    yield x, int(others[k]), shared_exactly


def _join_block(table: pa.Table) -> pa.Table:
    columns = [table[c].to_pylist() for c in ("node", "shingles", "group", "visits")]
    rows = sorted(zip(*columns, strict=True), key=lambda r: (len(r[1]), r[0]))
    tree = SignatureTree([np.frombuffer(r[1], np.uint64) for r in rows], [r[2] for r in rows], np.array([r[3] for r in rows]))
    links = tree.join()
    return pa.table({"a": pa.array([rows[x][0] for x, _, _ in links], pa.int64()), "b": pa.array([rows[y][0] for _, y, _ in links], pa.int64())})


def shingle_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, keys`` and codes: equal digests mean equal sets, null an empty one."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe, "doc_id long, n_shingles long, digest binary, keys array<long>, " + ", ".join(f"{c} long" for c in CODE_COLUMNS))


def similar_links(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct sets, named by their smallest doc_id.

    They connect all sets that any chain of similar pairs connects; pairs that would only
    confirm a connection are left out, so thousands of near copies give thousands of links.
    """
    sets = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").alias("node"), "n_shingles", "keys", *CODE_COLUMNS)).alias("s")).select("s.*").checkpoint()
    bands = sets.select(F.explode("keys").alias("key"), "node", *CODE_COLUMNS)
    placed = placed_in_blocks(sets.select("node", "n_shingles"), tied_sets(bands, FOLLOW, TIE))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    held = placed.join(texts, "node").select("node", "n_shingles", "block", "n_sets", "parts", "text")
    held = held.mapInArrow(_with_sets, "node long, n_shingles long, block long, n_sets long, parts int, shingles binary").checkpoint()
    return links_in_blocks(held, ["shingles"], _join_block)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and the smallest doc_id that links reach.

    Ids should be unique: of rows that repeat one, each belongs to the group of its own text. A
    document without words is linked with nothing. With a null doc_id, a row still finds its
    group through an equal text, and otherwise has none.
    """
    shared_dir(docs.sparkSession)
    described = shingle_sizes(docs).checkpoint()
    groups = connected_components(similar_links(docs, described))
    first = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = first.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return join_hot(described.select("doc_id", "n_shingles", "digest"), first, "digest").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a document with a smaller doc_id is linked to."""
    copies = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
