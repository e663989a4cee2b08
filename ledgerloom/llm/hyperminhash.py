"""Groups of near copies by compressed minimum hashes (HyperMinHash).

The set of a document holds its distinct two-word shingles. Two documents are linked when
100 * intersection >= 80 * union. A set is described by 160 registers. Each belongs to one hash
function and keeps its smallest value over the set in 16 bits: the number of leading zeros, and
ten bits after the first one. Small and large sets fill all registers.

1. Four registers make a band, and sets that share one of 40 bands meet. A pair at the threshold
   shares none in one of a billion cases.
2. Sets that meet are compared by two bits of 120 registers, which a quarter of the unequal ones
   share by chance. In a group of sets that share a band, the first set leads: sets that may be
   similar to it are tied to it, and those that surely are follow it; the others choose the next
   leader. So two similar sets are always tied, directly or through a leader, while sets with
   little in common, which met by chance, hardly ever are. Ties between sets that others connect
   already are left out, so a group of near copies gives about as many ties as it has sets.
3. Tied sets form blocks. In a block, sets that are not connected yet are compared by all
   registers, the estimate being freed of chance collisions, and what remains by their whole sets.
   Large blocks are dealt to several tasks; only sets outside of the main group of a block then
   travel to all parts of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.clusters import BAND_COLUMNS, codes, links_in_blocks, placed_in_blocks, tied_sets
from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.skew import join_hot
from ledgerloom.llm.words import blocks, mix, shingle_sets
from ledgerloom.session import shared_dir

WORDS = 2
PERCENT = 80
BANDS, ROWS = 40, 4
REGISTERS = BANDS * ROWS
MANTISSA = 10
# Estimates from 160 registers are off by 0.03 on average at the threshold: six times that is allowed.
LEAST_ESTIMATE = 0.6
# Of a leader's codes; the gap is that of two sets at the threshold, and six times its usual error.
FOLLOW, TIE = 0.8, 0.37

_seeds = np.random.default_rng(23).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one of 64-bit values, in 16 bits."""
    # The 53 high bits fit a float exactly, whose exponent and mantissa are what is asked for.
    parts = (least >> np.uint64(11)).astype(np.float64).view(np.uint64)
    zeros = np.minimum(1023 + 52 - (parts >> np.uint64(52)).astype(np.int64), 53)
    return (zeros << MANTISSA | (parts >> np.uint64(52 - MANTISSA)).astype(np.int64) & (1 << MANTISSA) - 1).astype(np.uint16)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; sets must not be empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets)
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for k, seed in enumerate(_seeds):
        out[:, k] = compress(np.minimum.reduceat(shingles * seed, starts))
    return out


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a set to others, from their registers and sizes."""
    equal = (others == one).mean(axis=1)
    # Smallest values of two unrelated sets fall into the same cell that often.
    chance = 0.72 * size * sizes / (size + sizes.astype(float)) ** 2 / 2**MANTISSA
    return (equal - chance) / (1 - chance)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, packed = [], [], []
        for texts in blocks(batch.column("text")):
            sets = shingle_sets(texts, WORDS)
            filled = [s for s in sets if len(s)]
            rows = iter(registers(filled) if filled else [])
            for s in sets:
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                packed.append(next(rows).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, the keys of its bands, each with the codes of the set."""
    for batch in batches:
        values = _unpack(batch.column("registers"))
        rows = values.astype(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        repeated = [np.repeat(c, BANDS) for c in (batch.column("node").to_numpy(), *codes(values).T)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys.reshape(-1).view(np.int64), *repeated)], BAND_COLUMNS)


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Swap the text for its shingles."""
    for batch in batches:
        sets = [s.tobytes() for texts in blocks(batch.column("text")) for s in shingle_sets(texts, WORDS)]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= PERCENT * (len(both) - shared)


def _link(table: pa.Table) -> pa.Table:
    """Links between sets that are not connected yet, one of which visits."""
    table = table.combine_chunks()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    node, group, visits = (table[c].to_numpy() for c in ("node", "group", "visits"))
    group = group.copy()
    described = _unpack(table["registers"])
    links = []
    for x in np.flatnonzero(visits):
        fits = (group != group[x]) & (100 * np.minimum(sizes, sizes[x]) >= PERCENT * np.maximum(sizes, sizes[x]))
        others = np.flatnonzero(fits)
        others = others[estimate(described[x], described[others], sizes[x], sizes[others]) >= LEAST_ESTIMATE]
        for y in others:
            if group[y] != group[x] and _similar(sets[x], sets[y]):
                links.append((node[x], node[y]))
                group[group == group[y]] = group[x]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _blocks(sets: DataFrame) -> DataFrame:
    bands = sets.mapInArrow(_bands, ", ".join(f"{c} long" for c in BAND_COLUMNS))
    return placed_in_blocks(sets, tied_sets(bands, FOLLOW, TIE))


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest doc_id that links reach, and the document with it is the one
    to keep. A-Z count as a-z; a text of one word has that word as its only shingle; without
    words, or with a null text, a document is linked with nothing. Equal sets are compared once.
    Ids should be unique: of rows that repeat one, each belongs to the group of its own text. A
    row without an id finds its group through an equal text, otherwise has none, and is not kept
    if it has one.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = texts.mapInArrow(_describe, "doc_id long, n_shingles long, digest binary, registers binary").checkpoint()
    sets = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min(F.struct(F.col("doc_id").alias("node"), "n_shingles", "registers")).alias("s")).select("digest", "s.*").checkpoint()
    placed = _blocks(sets.drop("digest"))
    held = placed.join(texts.withColumnRenamed("doc_id", "node"), "node").select("node", "n_shingles", "block", "n_sets", "parts", "registers", "text")
    held = held.mapInArrow(_with_sets, "node long, n_shingles long, block long, n_sets long, parts int, registers binary, shingles binary").checkpoint()
    groups = connected_components(links_in_blocks(held, ["registers", "shingles"], _link))
    named = sets.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = join_hot(described.select("doc_id", "n_shingles", "digest"), named, "digest").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
