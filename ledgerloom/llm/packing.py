"""Pack documents into token sequences of equal length and like attention cost.

The cost of a sequence is linear in its tokens and quadratic in the lengths of the documents
in it, as each token attends to its own document. A window of documents is packed at a time:
there are just as many sequences as its tokens fill, and documents go in descending length to
the cheapest sequence with room for them. When no sequence has room, the document is cut, so
that a window leaves less than one sequence of padding. Windows need no shuffle: each task
packs the documents it reads.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LENGTH = 2048
END_ID = 1
WINDOW_TOKENS = 2_000_000
# Cost of a token, and of a pair of tokens in one document.
LINEAR, QUADRATIC = 1.0, 1.0 / 1024
# The split of byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_loaded: dict[str, tiktoken.Encoding] = {}


def load(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level ``tokenizers`` file, as an encoder that is several times as fast.

    Its vocabulary is listed in the order of merges, so that ids serve as ranks. It writes
    bytes as characters: printable ones as they are, the others from 256 on.
    """
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - printable))}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
        _loaded[path] = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _loaded[path]


def encode(path: str, texts: list[str]) -> list[bytes]:
    """The ids of each text as little-endian 32-bit numbers; special strings in it count as such."""
    encoder = load(path)

    def ids(text: str) -> np.ndarray:
        try:
            return encoder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million white spaces in a row are too many for its splitter
            return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)

    return [ids(text).astype("<u4").tobytes() for text in texts]


def pack_window(lengths: list[int], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token lengths: (document, start, tokens, sequence, offset)."""
    out, rest, full = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - length + 1, length):  # whole sequences of their own
            out.append((doc, start, length, full, 0))
            full += 1
        if n % length:
            rest.append((n % length, doc, n - n % length))
    count = -(-sum(n for n, *_ in rest) // length)
    room, cost = np.full(count, length), np.zeros(count)
    rest.sort(key=lambda x: (-x[0], x[1]))
    for n, doc, start in rest:
        while n:
            price = np.where(room >= n, cost, np.inf)
            k = int(price.argmin())
            if price[k] == np.inf:
                k = int(room.argmax())
            part = min(n, int(room[k]))
            out.append((doc, start, part, full + k, length - int(room[k])))
            room[k] -= part
            cost[k] += LINEAR * part + QUADRATIC * part * part
            start, n = start + part, n - part
    return out


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``LENGTH`` tokens.

    Each document ends with ``END_ID``, so an empty or null text has one token. A piece has
    its place in the document (``start``, ``length``) and in the sequence (``sequence_id``,
    ``offset``), the CRC-32 of its ids, the tokens of its document, and with ``with_ids``
    the ids. Every row of ``docs`` is packed, repeated ones too. ``tokenizer`` is the path of
    a byte-level ``tokenizers`` file that is there on every machine.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def place(ids: list, tokens: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        sizes = [len(t) // 4 for t in tokens]
        pieces = sorted(pack_window(sizes), key=lambda p: (p[3], p[4]))
        for at in range(0, len(pieces), 10_000):
            rows, data = [], []
            for doc, start, n, sequence, offset in pieces[at : at + 10_000]:
                own = tokens[doc][4 * start : 4 * (start + n)]
                rows.append((ids[doc], start, n, zlib.crc32(own), sizes[doc], first + sequence, offset))
                data.append(own)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            if with_ids:
                columns.append(pa.array([np.frombuffer(d, "<i4") for d in data], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        ids, tokens, size = [], [], 0
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids += part.column("doc_id").to_pylist()
                new = [t + end for t in encode(tokenizer, [t or "" for t in part.column("text").to_pylist()])]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= WINDOW_TOKENS:
                    yield from place(ids, tokens, first)
                    first += len(tokens) + size // LENGTH + 1
                    ids, tokens, size = [], [], 0
        if ids:
            yield from place(ids, tokens, first)

    schema = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
