"""Trie of the prefixes that conversations share, also those that continue one another.

A conversation may be stored as a fork: it begins with the first turns of another one and goes
on with its own. Its full text is never put together. Every sequence of turns has a fingerprint,
a polynomial over the turns' digests modulo a prime; that of two sequences in a row follows from
theirs and the length of the second:

    f(head + tail) = f(head) * BASE ** len(tail) + f(tail)

So the prefixes of a fork come from the fingerprint of the shared head, taken from the other
conversation, and those of its own turns. Equal fingerprints form a node of the trie. Each member
of a node also carries a reference to its last turn, the digest of role and text, and the
fingerprint of its parent; members of a node must agree in both, or the job stops.

All counts below a node are sums over its members: what a part of the trie adds up to is first
given to the smallest conversation that runs through it. No step follows the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.skew import join_hot
from ledgerloom.session import shared_dir

PRIME = 2**127 - 1
BASE = 0x2545F4914F6CDD1D9E3779B97F4A7C15
INVERSE = pow(BASE, -1, PRIME)
EMPTY = bytes(16)


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big") % PRIME


def combine(head: int, tail: int, tail_length: int) -> int:
    """The fingerprint of a sequence from those of its two parts."""
    return (head * pow(BASE, tail_length, PRIME) + tail) % PRIME


def _own_turns(most_shared: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the turns of each conversation; fingerprints of its first turns and of those after the shared ones."""
        now, shared, place, first, own = None, 0, 0, 0, 0
        for batch in batches:
            places, owns, firsts, tails = [], [], [], []
            for conv_id, is_turn, skip, turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "shared", "last_turn")), strict=True):
                if conv_id != now:
                    now, shared, place, first, own = conv_id, 0, 0, 0, 0
                if is_turn:
                    place += 1
                    value = _number(turn)
                    first = (first * BASE + value) % PRIME if place <= most_shared else None
                    if place > shared:
                        own = (own * BASE + value) % PRIME
                else:
                    shared = skip or 0
                places.append(place)
                owns.append(place - shared if place > shared else 0)
                firsts.append(None if first is None else first.to_bytes(16, "big"))
                tails.append(own.to_bytes(16, "big"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(owns, pa.int64()), pa.array(firsts, pa.binary()), pa.array(tails, pa.binary()), batch.column("last_turn"), batch.column("n_chars")],
                ["conv_id", "place", "own", "first", "tail", "last_turn", "n_chars"],
            )

    return run


def _place_in_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each prefix and of the one before it."""
    for batch in batches:
        nodes, parents = [], []
        for head, own, tail, turn in zip(*(batch.column(c).to_pylist() for c in ("head", "own", "tail", "last_turn")), strict=True):
            node = combine(_number(head), _number(tail), own)
            nodes.append(node.to_bytes(16, "big"))
            parents.append(None if turn is None else ((node - _number(turn)) * INVERSE % PRIME).to_bytes(16, "big"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch.column("last_turn"), batch.column("n_chars")],
            ["conv_id", "depth", "node", "parent", "last_turn", "n_chars"],
        )


def prefixes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Every prefix of every conversation: ``conv_id, depth, node, parent, last_turn, n_chars``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), F.lit(0).cast("long").alias("shared"), F.col("turn").cast("long"),
        role.alias("role"), F.substring(text, 1, 64).alias("begins"), digest.alias("last_turn"), F.length(text).cast("long").alias("n_chars"),
    )
    forks = forks.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.min(F.struct(F.col("base_id").cast("long").alias("base_id"), F.greatest("shared", F.lit(0)).cast("long").alias("shared"))).alias("f")).select("conv_id", "f.*")
    none = {c: F.lit(None).cast(said.schema[c].dataType) for c in ("turn", "role", "begins", "last_turn", "n_chars")}
    listed = said.select("conv_id").distinct().join(forks, "conv_id", "full").select("conv_id", F.lit(False).alias("is_turn"), "shared", *(v.alias(c) for c, v in none.items()))
    most_shared = forks.agg(F.coalesce(F.max("shared"), F.lit(0))).first()[0]
    # The row that lists a conversation comes before its turns.
    order = [F.asc_nulls_first(c) for c in ("conv_id", "is_turn", "turn", "role", "begins", "last_turn")]
    own = said.unionByName(listed).repartition("conv_id").sortWithinPartitions(*order)
    own = own.mapInArrow(_own_turns(most_shared), "conv_id long, place long, own long, first binary, tail binary, last_turn binary, n_chars long").checkpoint()

    starts = own.where("place > 0").where(F.col("place") <= most_shared).select(F.col("conv_id").alias("base_id"), "place", "first", "last_turn", "n_chars")
    begun = forks.join(starts, "base_id").where("place <= shared").select("conv_id", F.col("place").alias("depth"), F.col("first").alias("head"), "last_turn", "n_chars")
    heads = begun.groupBy("conv_id").agg(F.max(F.struct("depth", "head")).alias("h")).select("conv_id", F.col("h.depth").alias("before"), "h.head")
    # A listed conversation stands for its empty prefix, the root.
    root = own.where("place = 0").select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("head"), "last_turn", "n_chars")
    shared = root.unionByName(begun).select("*", F.lit(0).cast("long").alias("own"), F.lit(EMPTY).alias("tail"))
    rest = own.where("own > 0").join(heads, "conv_id", "left").select(
        "conv_id", (F.coalesce("before", F.lit(0)) + F.col("own")).alias("depth"), F.coalesce("head", F.lit(EMPTY)).alias("head"), "last_turn", "n_chars", "own", "tail",
    )
    return shared.unionByName(rest).mapInArrow(_place_in_trie, "conv_id long, depth long, node binary, parent binary, last_turn binary, n_chars long")


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lists of each node, joined by commas."""
    def batch_of(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])

    now, digest = None, None
    for batch in batches:
        rows = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node == now:
                digest.update(b",")
            else:
                rows += [(now, digest.hexdigest())] if digest else []
                now, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield batch_of(rows)
    if digest:
        yield batch_of([(now, digest.hexdigest())])


def _ends(members: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in ascending order."""
    ends = members.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node")
    # Ids are listed in ranges first, so that a node where very many end has few rows.
    lists = ends.repartitionByRange("conv_id").groupBy("node", F.spark_partition_id().alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select("node", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "range").mapInArrow(_digest_lists, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the trie, each named by its smallest conversation and its depth.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; ``forks`` has ``conv_id``,
    ``base_id``, ``shared``: that conversation begins with the first ``shared`` turns of the
    other (fewer, if that has fewer) and leaves out as many of its own. Conversations in neither
    table do not exist, those without turns end at the root. Null roles and texts are empty; rows
    without a conv_id are left out; of several forks of a conversation the one with the smallest
    base counts. Turns are taken in the order of ``turn`` (null first), then role, the first 64
    characters of the text, and its digest.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from here down), ``saved_tokens``
    (characters that need not be stored again, from here down), ``ends_sha256`` (of the ids that
    end here).
    """
    shared_dir(turns.sparkSession)
    members = prefixes(turns, forks).checkpoint()
    agree = (F.min("last_turn").eqNullSafe(F.max("last_turn"))) & (F.min("parent").eqNullSafe(F.max("parent")))
    nodes = members.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
        F.when(agree, F.coalesce(F.max("n_chars"), F.lit(0))).otherwise(F.raise_error(F.lit("two prefixes share a fingerprint"))).cast("long").alias("n_chars"),
    )
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    upwards = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("above", F.coalesce(F.sum("saved").over(upwards), F.lit(0))).checkpoint()

    carried = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")).where("saved > 0 or leaves > 0")
    below = members.select("conv_id", "node").join(carried, "conv_id").groupBy("node").agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = join_hot(nodes, parents, "parent")
    return named.join(below, "node", "left").join(_ends(members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
