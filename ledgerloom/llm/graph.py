"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.skew import HOT_PART
from ledgerloom.session import shared_dir


TASK_LINKS = 200_000


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Add ``low`` of their node ``a`` to links; nodes with a thousandth of all links stay in place."""
    hot = F.broadcast(least.where(F.col("n") * HOT_PART >= total).select("a", "low"))
    marked = links.join(hot, "a", "left")
    return marked.where("low is not null").unionByName(marked.where("low is null").drop("low").join(least.where(F.col("n") * HOT_PART < total).drop("n"), "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node long, component long``.

    ``links`` has the columns ``a`` and ``b``. Every round ties the neighbours of a node to
    the smallest of them, first the larger and then the smaller ones, until each component
    is a star around its smallest node. The number of rounds grows with the logarithm of
    the longest path, and never more links are kept than there were.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").checkpoint()
    # Rounds over few links take few tasks, whose shuffles then have few files.
    tasks = 1 + links.count() // TASK_LINKS
    now = links.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    total, state = 2 * now.count(), None
    while total:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("n"))
        large = _with_least(both.where("b > a"), least, total).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Here every node is tied to smaller ones only, a few for each.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        now = small.select("x.a", "x.b").where("a <> b").distinct().coalesce(tasks).checkpoint()
        n, digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, digest) == state:
            break
        total, state = 2 * n, (n, digest)
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())
