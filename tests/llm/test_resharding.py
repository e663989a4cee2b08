"""Transfers against trying all splits, and the layout that follows from them."""

import itertools
import random
import zlib
from collections import Counter

import pytest

from ledgerloom.llm.queries import document_shards
from ledgerloom.llm.resharding import cheapest_transfers, reshard, write_changed_shards


def splits(n, k):
    return [(n,)] if k == 1 else [(a, *rest) for a in range(n + 1) for rest in splits(n - a, k - 1)]


@pytest.mark.parametrize("costs", [None, {(0, 0): 2, (0, 1): 3, (0, 2): 9, (1, 0): 1, (1, 1): 5, (1, 2): 4, (2, 0): 7, (2, 1): 1, (2, 2): 3}])
def test_transfers_cost_the_least(costs):
    price = lambda i, j: costs[i, j] if costs else int(i != j)
    for sizes, room in [((4, 0, 3), (2, 3, 2)), ((1, 5, 2), (3, 3, 4)), ((0, 0, 5), (5, 0, 0)), ((2, 2, 2), (1, 1, 4))]:
        flow = cheapest_transfers(sizes, room, costs)
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(3)] == list(sizes)
        assert all(sum(v for (_, j), v in flow.items() if j == k) <= room[k] for k in range(3))
        best = min(
            sum(x[j] * price(i, j) for i, x in enumerate(rows) for j in range(3))
            for rows in itertools.product(*(splits(s, 3) for s in sizes)) if all(sum(x[j] for x in rows) <= room[j] for j in range(3))
        )
        assert sum(v * price(i, j) for (i, j), v in flow.items()) == best


def test_too_little_room():
    with pytest.raises(ValueError):
        cheapest_transfers([5], [4])


def test_layout_is_even_gapless_and_mostly_in_place(spark, tmp_path):
    rows = [(i, i % 3, 10 + (i * 37) % 90, f"t{i}") for i in range(600)] + [(700, 0, 2000, "long"), (5, 2, 10, "again"), (5, 2, 10, "again"), (None, 1, 12, None)]
    frame = spark.createDataFrame(rows, "doc_id long, old_shard int, size long, text string")
    out = reshard(frame, 4).collect()
    assert sorted((tuple(r)[:4] for r in out), key=str) == sorted(rows, key=str)
    by = {s: [r for r in out if r["shard"] == s] for s in range(4)}
    sizes = [sum(r["size"] for r in x) for x in by.values()]
    assert max(sizes) - min(sizes) <= 60
    assert all(sorted(r["slot"] for r in x) == list(range(len(x))) for x in by.values())
    total = sum(r[2] for r in rows)
    assert sum(r["size"] for r in out if r["shard"] != r["old_shard"]) <= total / 4 + 200  # only the new shard is filled
    written = write_changed_shards(spark.createDataFrame(out), str(tmp_path / "new"))
    assert written == [0, 1, 2, 3]
    assert spark.read.parquet(str(tmp_path / "new")).count() == len(rows)
    assert reshard(frame.limit(0), 4).collect() == []


def test_changed_shards_are_stored_with_all_columns(spark, tmp_path):
    r = random.Random(2)
    rows = [(i, r.randbytes(10 * (i % 50)).hex(), "en") for i in range(800)] + [(5, "again", None), (5, "again", None), (None, "no id", "fr"), (None, None, "de")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    out = document_shards(spark, str(tmp_path))
    files = out.inputFiles()
    assert {f.split("/")[-2] for f in files} == {f"shard={k}" for k in range(16)}
    stored = spark.read.option("basePath", files[0].rsplit("/", 2)[0]).parquet(*files).collect()
    assert Counter((r["doc_id"], r["text"], r["lang"]) for r in stored) == Counter(rows)
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r["doc_id"], size(r["text"]), zlib.crc32((r["text"] or "").encode()), r["shard"], r["slot"]) for r in stored) == Counter((r["doc_id"], r["size"], r["text_crc32"], r["shard"], r["slot"]) for r in out.collect())
    for shard in range(16):
        slots = sorted(r["slot"] for r in stored if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_several_tasks_write_a_large_shard(spark, tmp_path):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "sha2(string(id), 256) AS text", "0 AS old_shard", "1 AS shard").repartition(4)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        write_changed_shards(docs, f"{tmp_path}/new")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list(tmp_path.glob("new/shard=1/*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/new").count() == 20_000
