"""Token counts against encoding whole texts."""

import os
import random

from tokenizers import Tokenizer

from ledgerloom.llm import token_counts
from ledgerloom.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_match_whole_texts(spark):
    r = random.Random(8)
    bits = ["the", "The", " ", " ", "\n", "\t", "don't", "12", "é", "é", "́", " ", " ", "\x1c", "\x85", "<|endoftext|>", "<|startoftext|>", "İ", "ß", "...", "你好", "🙂", "x" * 30, "\r\n"]
    rows = [(i, "".join(r.choices(bits, k=r.randint(0, 60)))) for i in range(300)] + [(1, "again"), (1, "again"), (None, "no id"), (400, None), (401, "")]
    tokenizer = Tokenizer.from_file(PATH)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_tokens int")
    for parts in (1, 5):
        got = count_tokens(frame.repartition(parts), PATH).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(frame.limit(0), PATH).collect() == []


def test_the_word_cache_stays_small(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 3)
    assert token_counts.count_pieces(PATH, [b"one", b"two"]).tolist() == [1, 1]
    assert token_counts.count_pieces(PATH, [b"one", b"two", b"three", b"xqzvw"]).tolist()[:3] == [1, 1, 1]
