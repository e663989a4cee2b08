"""Packed sequences hold every id of every document once, with little padding."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.packing import encode, pack_documents, pack_window

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n):
    r = random.Random(9)
    bits = ["the", "The", " ", " ", "  ", "\n", "\n\n", "\t", "don't", "12", "é", " ", " ", "\x1c", "\x1f", "\x85", "​", "<|endoftext|>", "...", "你好", "🙂", "\r\n"]
    return ["".join(r.choices(bits, k=r.randint(0, 60))) for _ in range(n)]


def test_ids_match_the_tokenizers_library():
    texts = odd_texts(3000)
    want = [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(PATH, texts)] == want


def test_windows_are_full_and_even():
    r = random.Random(1)
    lengths = [r.choice([1, 50, 300, 900, 2048, 5000]) + r.randint(0, 40) for _ in range(2000)]
    pieces = pack_window(lengths)
    sequences = {}
    for doc, start, n, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, n))
    assert len(sequences) == -(-sum(n % 2048 for n in lengths) // 2048) + sum(n // 2048 for n in lengths)
    for held in sequences.values():
        at = 0
        for offset, n in sorted(held):
            assert offset == at
            at += n
        assert at <= 2048


def test_pieces_rebuild_the_documents(spark, monkeypatch):
    texts = odd_texts(200) + ["word " * 6000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(900, None, 1), (901, "", 1), (None, "no id", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(2)
    tokenizer = Tokenizer.from_file(PATH)
    for window in (2_000_000, 3000):
        monkeypatch.setattr(packing, "WINDOW_TOKENS", window)
        out = pack_documents(frame, PATH, with_ids=True).collect()
        for doc, text, _ in rows:
            mine = sorted((p for p in out if p["doc_id"] == doc), key=lambda p: p["start"])
            ids = [i for p in mine for i in p["ids"]]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert {p["doc_tokens"] for p in mine} == {len(ids)}
        assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and p["length"] == len(p["ids"]) for p in out)
        by = {}
        for p in sorted(out, key=lambda p: p["offset"]):
            assert p["offset"] == by.get(p["sequence_id"], 0)
            by[p["sequence_id"]] = p["offset"] + p["length"]
        assert max(by.values()) <= 2048
    assert pack_documents(frame.limit(0), PATH).collect() == []


def test_very_long_white_space_is_packed(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {r["doc_id"]: r["doc_tokens"] for r in pack_documents(docs, PATH).select("doc_id", "doc_tokens").distinct().collect()}
    assert sizes == {i: len(Tokenizer.from_file(PATH).encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
