"""Move documents between shards so that sizes fit new capacities and the fewest bytes move.

The old sizes and new capacities of the shards make a small flow problem: a byte that stays
costs nothing, one that moves costs one (or what ``costs`` says). Its solution tells how many
bytes each shard keeps and hands to which others. A shard's documents are laid in order,
largest first, and cut at these amounts, so that the cuts fall between small documents.
Positions come from sums for each partition; only these sums and the flow reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir
from ledgerloom.storage import grouped_for_partitioned_write


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int], costs: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """Bytes that go from old shard i to new shard j at the lowest total cost.

    ``capacities`` must hold all bytes. Each step sends as much as possible along the
    cheapest path, which may take back what an earlier step sent.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards can't hold all bytes")
    cost = lambda i, j: (costs or {}).get((i, j), int(i != j))
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    old, new = range(len(sizes)), range(len(capacities))
    while any(left):
        reach = {("old", i): (0, None) for i in old if left[i]}
        for _ in range(len(sizes) + len(capacities)):
            changed = False
            for i in old:
                for j in new:
                    a, b, c = ("old", i), ("new", j), cost(i, j)
                    if a in reach and (b not in reach or reach[a][0] + c < reach[b][0]):
                        reach[b], changed = (reach[a][0] + c, a), True
                    if flow.get((i, j)) and b in reach and (a not in reach or reach[b][0] - c < reach[a][0]):
                        reach[a], changed = (reach[b][0] - c, b), True
            if not changed:
                break
        end = min((("new", j) for j in new if room[j]), key=lambda x: (reach[x][0], x[1]))
        path = [end]
        while reach[path[-1]][1]:
            path.append(reach[path[-1]][1])
        steps = [(b[1], a[1], 1) if b[0] == "old" else (a[1], b[1], -1) for a, b in zip(path, path[1:], strict=False)]
        amount = min([room[end[1]], left[path[-1][1]], *(flow[i, j] for i, j, sign in steps if sign < 0)])
        for i, j, sign in steps:
            flow[i, j] = flow.get((i, j), 0) + sign * amount
        room[end[1]] -= amount
        left[path[-1][1]] -= amount
    return {k: v for k, v in flow.items() if v}


def _offsets(rows: DataFrame, group: str, amount: Column) -> DataFrame:
    """For each partition and group, the amount in earlier partitions: at most a row for each pair."""
    sums = sorted(rows.groupBy("_part", group).agg(amount.alias("amount")).collect(), key=lambda r: (r[group], r["_part"]))
    at, out = {}, []
    for r in sums:
        out.append((r["_part"], r[group], at.get(r[group], 0)))
        at[r[group]] = at.get(r[group], 0) + r["amount"]
    return F.broadcast(rows.sparkSession.createDataFrame(out, f"_part int, {group} int, _before long"))


def reshard(rows: DataFrame, capacities: Sequence[int] | int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``old_shard`` and ``size``.

    ``capacities``: bytes of each new shard, or the number of new shards of equal size. The
    slots of a shard are 0, 1, 2 and so on. Rows should be narrow (ids and sizes); texts
    follow by :func:`write_changed_shards`.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    keys = [F.col("old_shard"), F.col("size").desc(), *(F.col(c) for c in rows.columns if c not in ("old_shard", "size"))]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = {r[0]: r[1] for r in laid.groupBy("old_shard").agg(F.sum("size")).collect()}
    if isinstance(capacities, int):
        total = sum(sizes.values())
        capacities = [total // capacities + (k < total % capacities) for k in range(capacities)]
    old = [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    transfers = cheapest_transfers(old, capacities)

    # A shard keeps its first and largest documents; the rest goes to the others in turn.
    shard, at = F.lit(None).cast("int"), {}
    place = 2 * (F.col("_before") + F.col("_sum")) - F.col("size")  # twice the middle of the document
    for (i, j), amount in sorted(transfers.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        start, at[i] = at.get(i, 0), at.get(i, 0) + amount
        shard = F.when((F.col("old_shard") == i) & (place >= 2 * start) & (place < 2 * at[i]), j).otherwise(shard)
    within = Window.partitionBy("_part", "old_shard").orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, 0)
    placed = laid.join(_offsets(laid, "old_shard", F.sum("size")), ["_part", "old_shard"]).withColumn("_sum", F.sum("size").over(within))
    placed = placed.withColumn("shard", shard).drop("_before", "_sum").checkpoint()
    order = Window.partitionBy("_part", "shard").orderBy(*keys)
    slots = placed.join(_offsets(placed, "shard", F.count("*")), ["_part", "shard"])
    return slots.withColumn("slot", F.col("_before") + F.row_number().over(order) - 1).select(*rows.columns, "shard", "slot")


def write_changed_shards(docs: DataFrame, folder: str) -> list[int]:
    """Write anew the shards that gain or lose documents, each as ``folder/shard=N``.

    ``docs`` has ``old_shard`` and ``shard`` beside its own columns. Several tasks share a
    large shard and write a file each. Returns the shards written; the files of all others
    stay valid as they are.
    """
    moved = docs.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("s")).distinct()
    changed = sorted(r[0] for r in moved.collect())
    if changed:
        rows = docs.where(F.col("shard").isin(changed)).drop("old_shard")
        grouped_for_partitioned_write(rows, ["shard"]).write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return changed
