"""From sets that share a key to links between similar ones, without comparing all pairs.

Sets come with codes of two bits from :data:`CODES` of their smallest hash values. Two sets agree in
a code if the values are the same, and else by chance in a quarter of the cases, so the codes
tell roughly how similar sets are before anything connects them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.skew import join_hot

CODES = 120
CODE_COLUMNS = ["codes1", "codes2", "codes3", "codes4"]
BAND_COLUMNS = ["key", "node", *CODE_COLUMNS]
LOW_BITS = np.uint64(0x5555555555555555)
# Shingles held by a task at once, per side.
PART_SHINGLES = 500_000
ANCHORS = 32


def codes(values: np.ndarray) -> np.ndarray:
    """The last two bits of ``CODES`` values of each set, packed into four integers."""
    bits = np.zeros((len(values), 256), np.uint8)
    bits[:, : 2 * CODES : 2] = values[:, :CODES] >> values.dtype.type(1) & values.dtype.type(1)
    bits[:, 1 : 2 * CODES : 2] = values[:, :CODES] & values.dtype.type(1)
    return np.packbits(bits, axis=1).view(np.int64)


def _ties(follow: float, tie: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tie the sets of each key to leaders; rows come sorted by key."""
        carried = [np.zeros(0, np.int64)] * (len(BAND_COLUMNS) + 1)
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in BAND_COLUMNS]
            # Leaders of a key that goes on from the last batch come first again. The last column names the group
            # of sets that ties connect so far, by its smallest node.
            rows = [np.concatenate(pair) for pair in zip(carried, [*new, new[1]], strict=True)]
            if not len(rows[0]):
                continue
            last_key, found, led = rows[0][-1], [], []
            while len(rows[0]):
                key, node, *described, group = rows
                first = np.ones(len(key), bool)
                first[1:] = key[1:] != key[:-1]
                starts, run = np.flatnonzero(first), np.cumsum(first) - 1
                leader = starts[run]
                differ = [(c ^ c[leader]).view(np.uint64) for c in described]
                unequal = sum(np.bitwise_count((d | d >> np.uint64(1)) & LOW_BITS).astype(int) for d in differ)
                alike = 1 - unequal / CODES / 0.75
                near = first | (alike >= tie)
                least = np.minimum.reduceat(np.where(near, group, np.iinfo(np.int64).max), starts)[run]
                tied = near & ~first & (group != least)
                # A leader from outside is tied to one set of the group that it joins.
                inside = np.flatnonzero(near & (group == least) & (group[leader] != least))
                tied[inside[np.unique(run[inside], return_index=True)[1]]] = True
                found.append((node[tied], node[leader][tied]))
                rows[-1] = np.where(near, least, group)
                led.append([c[first & (key == last_key)] for c in rows])
                rows = [c[~first & (alike < follow)] for c in rows]
            carried = [np.concatenate(c) for c in zip(*led, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    return run


def tied_sets(bands: DataFrame, follow: float, tie: float) -> DataFrame:
    """Ties ``a, b`` that connect similar sets among those that share a key.

    ``bands`` has the ``BAND_COLUMNS``. In the sets of a key, the first one leads. Sets whose
    codes make a similarity of ``tie`` to it likely are tied to it, and those with ``follow``
    are done with; the others choose the next leader. ``follow`` exceeds ``tie`` by so much
    that two similar sets are tied to the same leader, if neither leads the other. Ties
    between sets that others connect already are left out, so there are about as many as sets.
    """
    return bands.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_ties(follow, tie), "a long, b long")


def placed_in_blocks(sets: DataFrame, ties: DataFrame) -> DataFrame:
    """Tied sets with their ``block``, its number of sets ``n_sets`` and of ``parts`` it is dealt to."""
    placed = sets.join(connected_components(ties).withColumnRenamed("component", "block"), "node").checkpoint()
    sizes = placed.groupBy("block").agg(F.count("*").alias("n_sets"), F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    return join_hot(placed, sizes, "block")


Link = Callable[[pa.Table], pa.Table]


def _within_parts(held: DataFrame, columns: list[str], link: Link) -> DataFrame:
    """Links inside each part of a block; some sets of a large block are in all of its parts and connect them."""
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    everywhere = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.greatest(F.floor(F.col("n_sets") / ANCHORS), F.lit(1))) == 0)
    parts = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    cells = held.select("node", F.col("node").alias("group"), F.lit(True).alias("visits"), *columns, "block", F.explode(parts).alias("part"))
    return cells.groupBy("block", "part").applyInArrow(link, "a long, b long")


def _across_parts(large: DataFrame, links: DataFrame, columns: list[str], link: Link) -> DataFrame:
    """Links between parts of blocks: sets outside of the largest group of their block visit all parts."""
    groups = connected_components(links).withColumnRenamed("component", "group")
    held = large.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).checkpoint()
    counted = held.groupBy("block", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    main = counted.groupBy("block").agg(F.max_by("group", F.struct("n", "group")).alias("main"), (F.sum("size") - F.max_by("size", F.struct("n", "group"))).alias("outside"))
    visits = main.where("outside > 0").withColumn("visit_parts", F.ceil(F.col("outside") / PART_SHINGLES).cast("int"))
    held = join_hot(held, visits, "block").where("main is not null")
    spread = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    kept = ["node", "group", *columns, "block"]
    hosts = held.select(*kept, F.lit(False).alias("visits"), spread(F.col("parts")).alias("part"), F.explode(F.sequence(F.lit(0), F.col("visit_parts") - 1)).alias("visit_part"))
    guests = held.where("group <> main").select(*kept, F.lit(True).alias("visits"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), spread(F.col("visit_parts")).alias("visit_part"))
    return hosts.unionByName(guests).groupBy("block", "part", "visit_part").applyInArrow(link, "a long, b long")


def links_in_blocks(held: DataFrame, columns: list[str], link: Link) -> DataFrame:
    """Links ``a, b`` that connect what similar pairs connect, in the blocks of :func:`placed_in_blocks`.

    ``held`` is stored and has ``columns`` besides. ``link`` gets them with ``node``, ``group`` and ``visits``
    for some sets of a block, and returns links between different groups, one set of which visits.
    """
    links = _within_parts(held, columns, link).checkpoint()
    large = held.where("parts > 1")
    return links.unionByName(_across_parts(large, links, columns, link)) if large.limit(1).count() else links
