"""Find documents that hold the passages of a benchmark, also in another order.

Greedy string tiling covers a benchmark item with word sequences that a document holds as
well: of all common sequences the longest is marked first, then the next longest among the
words still free, down to ``TILE`` words. An item whose words are mostly covered was seen,
whatever order its parts have in the document.

Documents and items meet by seeds: hashes of ``TILE`` consecutive words. A pair is tiled
only if its seeds could cover enough of the item. The seeds of a corpus never move; those
of the benchmark go to all tasks, in blocks of at most ``BLOCK_BYTES`` bytes of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import runs
from ledgerloom.llm.words import blocks, find_words, mix, power_tables, prefix_sums, window_hashes

TILE = 5
COVERED = 75  # percent of an item's words
BLOCK_BYTES = 16_000_000
FILTER_BITS = 22


class Seeds:
    """The seeds of some benchmark items, sorted by hash; an item's equal seeds are one, with their number."""

    def __init__(self, texts: list[str]):
        hashes, items, counts, self.words = [], [], [], []
        for block in blocks(pa.array(texts, pa.large_string())):
            words = find_words(block, fold_case=True)
            for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                self.words.append(words.hashes[a:b])
                seeds, n = np.unique(window_hashes(words.hashes[a:b], TILE), return_counts=True)
                hashes.append(seeds)
                items.append(np.full(len(seeds), block.first + k))
                counts.append(n)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes = self.hashes[order]
        self.items, self.counts = (np.concatenate([np.zeros(0, np.int64), *x])[order] for x in (items, counts))
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def possible(self, grams: np.ndarray) -> np.ndarray:
        """Places of the grams that may be seeds."""
        return np.flatnonzero(self.known[grams >> np.uint64(64 - FILTER_BITS)])

    def candidates(self, text: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and an item whose common seeds could cover enough of the item."""
        order = np.lexsort((grams, text))
        order = order[runs(text[order], grams[order])]  # a gram that a text repeats is looked up once
        text, grams = text[order], grams[order]
        first, last = (np.searchsorted(self.hashes, grams, side) for side in ("left", "right"))
        n = last - first
        seed = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text, item = np.repeat(text, n), self.items[seed]
        order = np.lexsort((item, text))
        text, item, counts = text[order], item[order], self.counts[seed[order]]
        at = runs(text, item)
        if not len(at):
            return text, item
        text, item, words = text[at], item[at], TILE * np.add.reduceat(counts, at)
        enough = 100 * words >= COVERED * self.sizes[item]
        return text[enough], item[enough]


def covered_words(places: np.ndarray) -> np.ndarray:
    """The words that lie in any of the seeds at ``places``."""
    return np.unique(places[:, None] + np.arange(TILE))


class Side:
    """Words of a text or an item, given by hash and place, that tiles mark one by one."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        self.places, self.free, self.sums = places, np.ones(len(words), bool), prefix_sums(words)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All runs of ``n`` neighbouring free words: where each begins, and its hash."""
        marked = np.append(0, np.cumsum(~self.free))
        near = self.places[n - 1 :] - self.places[: len(self.places) - n + 1] == n - 1
        at = np.flatnonzero((marked[n:] == marked[:-n]) & near)
        return at, mix((self.sums[at + n] - self.sums[at]) * power_tables(len(self.sums))[1][at])

    def take(self, at: int, n: int) -> bool:
        """Mark ``n`` words if they are still free; no earlier tile is shorter, so the ends tell."""
        if not (self.free[at] and self.free[at + n - 1]):
            return False
        self.free[at : at + n] = False
        return True


def tiles(text: Side, item: Side) -> list[tuple[int, int, int]]:
    """Greedy tiling: (place in the text, place in the item, words).

    The longest common run of free words is found by halving, as every part of a common run
    is common too. All tiles of that length are marked, first ones first, before the next
    length. Memory grows with the words of both sides, not with the ways to match them.
    """
    out, most = [], min(len(text.free), len(item.free))
    while most >= TILE:
        least = TILE - 1  # the greatest length known to be common
        while least < most:
            n = (least + most + 1) // 2
            least, most = (n, most) if np.isin(item.windows(n)[1], text.windows(n)[1]).any() else (least, n - 1)
        if least < TILE:
            break
        (in_text, known), (in_item, wanted) = text.windows(least), item.windows(least)
        order = np.argsort(known, kind="stable")
        in_text, known = in_text[order], known[order]
        first, last = (np.searchsorted(known, wanted, side).tolist() for side in ("left", "right"))
        tried: dict[int, int] = {}
        for at, low, high in zip(in_item.tolist(), first, last, strict=True):
            k = tried.get(low, low)
            if k == high or not item.free[at] or not item.free[at + least - 1]:
                continue
            while k < high and not text.take(int(in_text[k]), least):
                k += 1
            if k < high:
                item.take(at, least)
                out.append((int(text.places[in_text[k]]), int(item.places[at]), least))
                k += 1
            tried[low] = k
        most = least - 1
    return out


def _leaks(seeds: Seeds, column: pa.Array) -> Iterator[tuple[int, int, int, int, list[tuple[int, int, int]]]]:
    """Items that texts hold: (text, item, words of the item, words covered, tiles)."""
    for texts in blocks(column):
        words = find_words(texts, fold_case=True)
        grams = window_hashes(words.hashes, TILE)
        at = seeds.possible(grams)
        text = np.searchsorted(words.bounds, at, "right") - 1
        whole = at + TILE <= words.bounds[text + 1]
        at, text = at[whole], text[whole]
        grams = grams[at]
        for t, i in zip(*(c.tolist() for c in seeds.candidates(text, grams)), strict=True):
            a, b = np.searchsorted(text, (t, t + 1))
            item = seeds.words[i]
            wanted = window_hashes(item, TILE)
            in_item = covered_words(np.flatnonzero(np.isin(wanted, grams[a:b])))
            if 100 * len(in_item) < COVERED * len(item):
                continue
            in_text = covered_words(at[a:b][np.isin(grams[a:b], wanted)])
            found = tiles(Side(words.hashes[in_text], in_text - words.bounds[t]), Side(item[in_item], in_item))
            covered = sum(n for *_, n in found)
            if 100 * covered >= COVERED * len(item):
                yield texts.first + t, i, len(item), covered, sorted(found)


def _tile_documents(seeds: Seeds, ids: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id")
            out = [
                (docs[text].as_py(), ids[item], size, covered, [dict(zip(("text_word", "item_word", "words"), t, strict=True)) for t in found])
                for text, item, size, covered, found in _leaks(seeds, batch.column("text"))
            ]
            if out:
                types = [pa.int64()] * 4 + [pa.list_(pa.struct([("text_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["doc_id", "item_id", "item_words", "covered_words", "tiles"])

    return run


def _without_leaks(seeds: Seeds):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, *_ in _leaks(seeds, batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))

    return run


def _seed_blocks(benchmark: DataFrame) -> Iterator[tuple[Seeds, list[int]]]:
    """The seeds of the benchmark's items and their ids, block by block."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-2 * size // BLOCK_BYTES))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield Seeds([r[1] for r in rows]), [r[0] for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id, item_id`` where the document covers the item, with the tiles that show it.

    ``benchmark`` has ``item_id`` and ``text``. Case of A-Z is ignored. Items of fewer than
    ``TILE`` words, empty ones and nulls match nothing. Rows that are repeated on either
    side are repeated in the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, item_words long, covered_words long, tiles array<struct<text_word:long,item_word:long,words:long>>"
    found = None
    for seeds, ids in _seed_blocks(benchmark):
        leaks = texts.mapInArrow(_tile_documents(seeds, ids), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whatever their doc_id."""
    for seeds, _ in _seed_blocks(benchmark):
        docs = docs.mapInArrow(_without_leaks(seeds), docs.schema)
    return docs
