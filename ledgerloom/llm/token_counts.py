"""Count the tokens of documents by counting each distinct pre-token once.

A tokenizer that drops white space splits a text there before anything else, so that the
token count of a text is the sum over its white-space-separated words. Each task lists the
words of its documents with how often each document has them; the lists meet by word, where
the tokenizer sees every distinct word once; its count, times the frequencies, is summed by
document. No token ids of a document are ever made. Words that many documents of a task
share are counted there at once, so that the most frequent ones don't pile up in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import pack, runs, stops, unpack, unpack_all
from ledgerloom.llm.words import blocks, find_words

# A word in this many documents of a batch is counted in place.
COMMON_DOCS = 32
# Texts whose words are listed together; the lists take about twenty times as much memory.
SLICE_BYTES = 12_000_000
CACHED_WORDS = 200_000

_loaded: dict[str, tuple] = {}


def count_pieces(path: str, words: list[bytes]) -> np.ndarray:
    """Tokens of each word; the counts of recent words are remembered."""
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[path] = tokenizer, {}
    tokenizer, known = _loaded[path]
    new = [w for w in words if w not in known]
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = words
    for at in range(0, len(new), 10_000):
        part = new[at : at + 10_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)), strict=True))
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each bucket, from rows that are sorted by it."""
    now, held = None, []
    for batch in batches:
        for bucket, *row in zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)), strict=True):
            if now is not None and bucket != now:
                yield now, held
                held = []
            now = bucket
            held.append(row)
    if held:
        yield now, held


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` each."""
    rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _rows(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "bucket" else pa.binary()) for n, c in zip(names, columns, strict=True)], names)


def _list_words(path: str, buckets: int):
    """Words and their documents, by bucket of the word; each document itself, by its own bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in (part for whole in batches for part in _slices(whole)):
            column, sizes = batch.column("text"), np.zeros(len(batch), np.int64)
            hashes, owners, names_at, texts_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)], []
            for texts in blocks(column):
                words = find_words(texts, fold_case=False)
                hashes.append(words.hashes)
                owners.append(texts.first + words.text_of())
                names_at.append(np.stack([np.full(len(words.starts), len(texts_of)), words.starts, words.ends], axis=1))
                texts_of.append(texts.data.tobytes())
                sizes[texts.first : texts.first + len(texts)] = np.diff(texts.bounds)
            hashes, owners, names_at = map(np.concatenate, (hashes, owners, names_at))
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], owners[order]
            pair = runs(hashes, owners)
            often, doc = stops(pair, len(hashes)) - pair, owners[pair]
            word = runs(hashes[pair])
            n_docs = stops(word, len(pair)) - word
            names = [texts_of[k][a:b] for k, a, b in names_at[order[pair[word]]].tolist()]
            bucket = np.where(n_docs >= COMMON_DOCS, -1, (hashes[pair[word]] % np.uint64(buckets)).astype(np.int64))
            by = np.argsort(bucket, kind="stable")
            at = runs(bucket[by])
            known, out = np.zeros(len(batch), np.int64), []
            for a, b in zip(at.tolist(), stops(at, len(by)).tolist(), strict=True):
                mine = by[a:b]
                n = n_docs[mine]
                pairs = np.repeat(word[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
                own = [names[i] for i in mine.tolist()]
                if bucket[mine[0]] < 0:
                    known += np.bincount(doc[pairs], np.repeat(count_pieces(path, own), n) * often[pairs], len(batch)).astype(np.int64)
                else:
                    out.append((int(bucket[mine[0]]), b"\n".join(own), pack(n), pack(row + doc[pairs], often[pairs])))
            ids = batch.column("doc_id")
            for k in range(min(buckets, len(batch))):
                i = np.arange(k, len(batch), buckets)
                mine = ids.take(pa.array(i))
                packed = pack(row + i, known[i], sizes[i], mine.is_valid().to_numpy(False).astype(np.int64), mine.fill_null(0).to_numpy())
                out.append((int((row + k) % buckets), None, None, packed))
            row += len(batch)
            yield _rows(["bucket", "words", "n_docs", "docs"], out)

    return run


def _count_words(path: str, buckets: int):
    """Count the distinct words of a partition, and sum them by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bucket, rows in _each_bucket(batches):
            lists = [(words.split(b"\n"), n, packed) for words, n, packed in rows if words is not None]
            distinct = list(set().union(*(x[0] for x in lists)))
            pieces = dict(zip(distinct, count_pieces(path, distinct).tolist(), strict=True))
            for words, n, packed in lists:
                doc, often = unpack(packed)
                docs.append(doc)
                sums.append(np.repeat(np.fromiter(map(pieces.__getitem__, words), np.int64, len(words)), unpack(n)[0]) * often)
            yield _rows(["bucket", "partial", "docs"], [(bucket, None, packed) for words, _, packed in rows if words is None])
        doc, where = np.unique(np.concatenate(docs), return_inverse=True)
        total = np.bincount(where, np.concatenate(sums), len(doc)).astype(np.int64)
        by = np.argsort(doc % buckets, kind="stable")
        at = runs((doc % buckets)[by])
        yield _rows(["bucket", "partial", "docs"], [(int(doc[by[a]] % buckets), pack(doc[by[a:b]], total[by[a:b]]), None) for a, b in zip(at.tolist(), stops(at, len(by)).tolist(), strict=True)])

    return run


def _sum_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in _each_bucket(batches):
        row, known, size, valid, doc = unpack_all([docs for _, docs in rows if docs is not None])
        order = np.argsort(row)
        total = known[order]
        for partial, _ in rows:
            if partial is not None:
                which, n = unpack(partial)
                total[np.searchsorted(row, which, sorter=order)] += n
        yield pa.RecordBatch.from_arrays([pa.array(doc[order], mask=valid[order] == 0), pa.array(size[order]), pa.array(total)], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row; null texts are empty.

    ``tokenizer`` is the path of a ``tokenizers`` file, there on every machine, whose
    tokenizer drops white space. Special strings in a text count as the library takes them by
    default. Rows are told apart by their place in ``docs``, so repeated and null doc_ids
    are counted one by one; ``docs`` must give the same rows again when a task is repeated,
    as stored tables do.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words = texts.mapInArrow(_list_words(tokenizer, parts), "bucket int, words binary, n_docs binary, docs binary")
    counted = words.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_count_words(tokenizer, parts), "bucket int, partial binary, docs binary")
    return counted.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_sum_documents, "doc_id long, n_bytes long, n_tokens long")
