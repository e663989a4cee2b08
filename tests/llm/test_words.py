"""Words of texts longer than what is hashed at once."""

import random

import numpy as np
import pyarrow as pa

from ledgerloom.llm.suffix_dedup import text_blocks
from ledgerloom.llm.words import BLOCK_BYTES, RangeHashes, Texts, blocks, find_words, pieces


def test_hashes_of_a_long_text_are_those_of_its_words():
    r = random.Random(3)
    words = ["".join(r.choices("abcdef", k=r.randint(1, 9))) for _ in range(400_000)]
    words[5] = "x" * (2 * BLOCK_BYTES)  # one word over several parts
    words[-1] = "end" * BLOCK_BYTES
    (long,) = blocks(pa.array([" ".join(words)]))
    assert len(long.data) > 5 * BLOCK_BYTES
    found = find_words(long, fold_case=True)
    assert len(found.hashes) == len(words)
    for k in [0, 4, 6, len(words) - 2, *r.sample(range(6, len(words) - 1), 300)]:
        alone = np.frombuffer(words[k].upper().encode(), np.uint8)
        assert found.hashes[k] == RangeHashes(alone, True)(np.array([0]), np.array([len(alone)]))[0]
    edges = [int(np.searchsorted(found.starts, at)) - 1 for at in range(BLOCK_BYTES, len(long.data), BLOCK_BYTES)]
    for k in edges:  # words that lie on both sides of a cut
        (text,) = blocks(pa.array([words[k]]))
        if len(text.data) <= BLOCK_BYTES:
            assert found.hashes[k] == find_words(text, True).hashes[0]
    (twice,) = blocks(pa.array([words[5] + " " + words[5] + " y" + words[5]]))
    same = find_words(twice, True).hashes
    assert same[0] == same[1] != same[2] and same[0] == found.hashes[5]


def test_pieces_of_a_long_text_hold_every_window_once():
    data = np.frombuffer(random.Random(5).randbytes(5000), np.uint8)
    text, windows = Texts(0, data, np.array([0, 5000])), []
    for piece, place in pieces(text, 49, limit=700):
        _, _, _, start, count = text_blocks(piece, 50)
        windows += [place + a + k for a, n in zip(start.tolist(), count.tolist(), strict=True) for k in range(n)]
    assert sorted(windows) == list(range(4951))
