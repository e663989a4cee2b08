"""Remove byte strings that an earlier document already holds, by sorting suffixes.

A byte goes if a string of ``length`` bytes around it also starts in a document with a
smaller doc_id. Sorting every suffix of a corpus in one array isn't possible on a cluster,
so the suffixes are dealt out first:

1. Each window of ``length`` bytes belongs to the smallest 16-byte hash in it. Neighbouring
   windows share it and travel as one block, of which only hashes and the place are
   shuffled. Equal windows always meet under the same hash.
2. Equal blocks need one place in the suffix order: all but the one of the smallest doc_id
   are repeated whole. Where different blocks meet, those that remain have their bytes cut
   from the texts, and all suffixes in them are sorted deep-shallow: a multikey quicksort
   on eight-byte characters to a shallow depth, then blind tries for the groups that are
   still tied, which look only at the bytes where a group branches.
3. Suffixes that agree for ``length`` bytes are neighbours then; all but those of the
   smallest doc_id are repeated.

Equal blocks are merged before the shuffle, so a text that fills a third of the corpus
sends one block per task. Memory in a task depends on the size of a bucket, which falls
with ``spark.sql.shuffle.partitions``. Where a common phrase stands in very many contexts, all
their blocks have its hash; these are cut into parts of a few windows each, which are dealt
out by the bytes around the phrase.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import pack, runs, stops, unpack, unpack_all
from ledgerloom.llm.words import RangeHashes, Texts, blocks, mix, pieces
from ledgerloom.session import shared_dir

GRAM = 16
SHALLOW = 24
# Blocks held in a task before they are merged and sent on.
FLUSH_BLOCKS = 2_000_000
BUCKETS_PER_PARTITION = 2
# Each task cuts bytes for all of these, so they are fewer.
COMPARED_PER_PARTITION = 4
# More different blocks under one hash are dealt out by parts of so many windows.
HOT_BLOCKS = 20_000
HOT_WINDOWS = 5
SPLIT = -1  # stands for the group of a block that is to be cut into parts
NO_ID = 2**63 - 1
BYTE_LIMITS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)

PLACES = "bucket int, settled boolean, data binary"
FOUND = "doc long, variant int, spans binary, compare binary"


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), order, np.ascontiguousarray(data), strides=(1,))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each place on."""
    eight = _words(data, "<u8")
    return mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + (eight[8:] ^ (eight[8:] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F))


def text_blocks(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring windows with the same smallest hash: (hash, hash of the bytes, text, start, windows)."""
    data, width = texts.data, length - GRAM + 1
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    low = gram_hashes(data)
    step = 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[: len(low) - (width - step)], low[width - step :])
    change = np.empty(len(low), bool)
    change[0] = True
    np.not_equal(low[1:], low[:-1], out=change[1:])
    sizes = np.diff(texts.bounds)
    whole = np.flatnonzero(sizes >= length)
    first, stop = texts.bounds[whole], texts.bounds[whole + 1] - length + 1  # windows of each text
    inside = np.zeros(len(low) + 1, np.int8)
    np.add.at(inside, first, 1)
    np.add.at(inside, stop, -1)
    change[first] = True
    change &= np.cumsum(inside[:-1], dtype=np.int8) > 0
    starts = np.flatnonzero(change)
    text = whole[np.searchsorted(first, starts, "right") - 1]
    ends = np.minimum(np.append(starts[1:], len(low)), texts.bounds[text + 1] - length + 1)
    return low[starts], RangeHashes(data)(starts, ends + length - 1), text, starts - texts.bounds[text], ends - starts


def _bucket_rows(bucket: np.ndarray, settled: bool, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket with the packed columns of its places."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    at = runs(bucket)
    rows = [pack(*(c[a:b] for c in columns)) for a, b in zip(at.tolist(), stops(at, len(bucket)).tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[at].astype(np.int32)), pa.array(np.full(len(at), settled)), pa.array(rows, pa.binary())], ["bucket", "settled", "data"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[list, list]]]:
    """Of rows sorted by bucket, the values that are open and those that are settled."""
    held, now = ([], []), None
    for batch in batches:
        for bucket, settled, data in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if now is not None and bucket != now:
                yield now, held
                held = ([], [])
            now = bucket
            held[settled].append(data)
    if now is not None:
        yield now, held


class Places:
    """Gathers places of many buckets, so that they leave in few rows, by bucket of their document."""

    def __init__(self, buckets: int):
        self.buckets, self.held, self.size = buckets, ([], []), 0

    def add(self, settled: bool, *columns: np.ndarray) -> None:
        self.held[settled].append(columns)
        self.size += len(columns[0])

    def send(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """All places, if there are at least so many."""
        if self.size >= least:
            for settled, parts in enumerate(self.held):
                if parts:
                    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                    yield _bucket_rows(columns[0] % self.buckets, bool(settled), columns)
            self.held, self.size = ([], []), 0


def merge_spans(doc, variant, start, end) -> tuple[np.ndarray, ...]:
    """Join spans of a text that overlap or touch; sorted by document."""
    order = np.lexsort((start, variant, doc))
    doc, variant, start, end = (c[order] for c in (doc, variant, start, end))
    new = np.zeros(len(doc), bool)
    new[runs(doc, variant)] = True
    far = np.cumsum(new) << 40  # texts one after the other, so that one pass does them all
    new[1:] |= (far + start)[1:] > np.maximum.accumulate(far + end)[:-1]
    first = np.flatnonzero(new)
    reach = np.maximum.reduceat(end, first) if len(first) else end
    return doc[first], variant[first], start[first], reach


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its repeated spans, and its blocks that are still to compare."""
    for _, (open_, settled) in _buckets(batches):
        rows: dict[tuple[int, int], list] = {}
        for k, columns in enumerate((merge_spans(*unpack_all(settled)) if settled else None, unpack_all(open_) if open_ else None)):
            if columns is None:
                continue
            order = np.lexsort(columns[1::-1])
            doc, variant, *rest = (c[order] for c in columns)
            at = runs(doc, variant)
            for a, b in zip(at.tolist(), stops(at, len(doc)).tolist(), strict=True):
                rows.setdefault((int(doc[a]), int(variant[a])), [None, None])[k] = pack(*(c[a:b] for c in rest))
        ids = list(rows)
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in ids], pa.int64()), pa.array([v for _, v in ids], pa.int32()), *(pa.array([r[k] for r in rows.values()], pa.binary()) for k in (0, 1))], ["doc", "variant", "spans", "compare"])


def _merge_equal(low, content, doc) -> tuple[np.ndarray, np.ndarray]:
    """Sort blocks; True where another, equal block lies in a document with a smaller id."""
    order = np.lexsort((doc, content, low))
    at = runs(low[order], content[order])
    least = np.repeat(doc[order][at], stops(at, len(order)) - at)
    return order, doc[order] > least


def _find_blocks(length: int, buckets: int):
    def send(parts) -> Iterator[pa.RecordBatch]:
        low, content, doc, variant, start, count = map(np.concatenate, zip(*parts, strict=True))
        order, repeated = _merge_equal(low, content, doc)
        low, content, doc, variant, start, count = (c[order] for c in (low, content, doc, variant, start, count))
        # Repeated blocks are settled: they go on to any bucket, spread by document.
        bucket = ((low >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        yield _bucket_rows((doc % buckets)[repeated], True, [c[repeated] for c in (doc, variant, start, start + count + length - 1)])
        # The hash of the bytes goes whole: blocks that agree in it count as equal.
        mine = ~repeated
        yield _bucket_rows(bucket[mine], False, [c[mine] for c in (low & np.uint64(2**40 - 1), content, doc, variant, start, count)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            variants = batch.column("variant").to_numpy()
            for texts, place in (p for b in blocks(batch.column("text")) for p in pieces(b, length - 1)):
                low, content, text, start, count = text_blocks(texts, length)
                held.append((low, content, ids[texts.first + text], variants[texts.first + text].astype(np.int64), start + place, count))
                size += len(low)
                if size >= FLUSH_BLOCKS:
                    yield from send(held)
                    held, size = [], 0
        if size:
            yield from send(held)

    return run


def compared_groups(buckets: int) -> int:
    """Into how many groups the blocks go that are compared byte by byte."""
    return buckets // BUCKETS_PER_PARTITION * COMPARED_PER_PARTITION


def _match_blocks(length: int, buckets: int, hot: int = HOT_BLOCKS):
    """From blocks of whole buckets: repeated spans, and blocks that must be compared byte by byte."""

    def match(bucket: int, rows: list[bytes], found: Places) -> None:
        low, content, doc, variant, start, count = unpack_all(rows)
        order = np.argsort(low)
        at = runs(low[order])
        sizes = stops(at, len(order)) - at
        order = order[np.repeat(sizes > 1, sizes)]  # a hash met once is settled
        if not len(order):
            return
        low, content, doc, variant, start, count = (c[order] for c in (low, content, doc, variant, start, count))
        order, repeated = _merge_equal(low, content, doc)
        low, content, doc, variant, start, count = (c[order] for c in (low, content, doc, variant, start, count))
        at = runs(low)
        kinds = np.zeros(len(low), np.int64)
        kinds[runs(low, content)] = 1
        several = (np.add.reduceat(kinds, at) > 1) & (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))
        several = np.repeat(several, stops(at, len(low)) - at) & ~repeated
        end = start + count + length - 1
        found.add(True, *(c[repeated] for c in (doc, variant, start, end)))
        group = ((low * np.uint64(31) + np.uint64(bucket)) % np.uint64(compared_groups(buckets))).astype(np.int64)
        often = np.repeat(np.add.reduceat(several.astype(np.int64), at) > hot, stops(at, len(low)) - at)
        group[often] = SPLIT
        found.add(False, *(c[several] for c in (doc, variant, start, end, group)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Places(buckets)
        for bucket, (open_, settled) in _buckets(batches):
            if settled:
                found.add(True, *merge_spans(*unpack_all(settled)))
            if open_:
                match(bucket, open_, found)
            yield from found.send(FLUSH_BLOCKS)
        yield from found.send()

    return run


def block_parts(block: memoryview, length: int) -> list[tuple[int, int, int]]:
    """Cut a block into parts: (start, end, checksum of the bytes that all windows of the part share).

    A part holds the windows that begin about equally far before the smallest hash, so that
    equal windows of any two blocks lie in parts with the same checksum.
    """
    grams = gram_hashes(np.frombuffer(block, np.uint8))
    smallest = np.flatnonzero(grams == grams.min())
    windows = np.arange(len(block) - length + 1)
    place = smallest[np.searchsorted(smallest, windows)]
    kind = (place - windows) // HOT_WINDOWS
    first = runs(place, kind)
    out = []
    for a, b in zip(first.tolist(), stops(first, len(windows)).tolist(), strict=True):
        shared = int(place[a] - kind[a] * HOT_WINDOWS)
        out.append((a, b - 1 + length, zlib.crc32(block[shared : shared + length - HOT_WINDOWS + 1], int(kind[a]))))
    return out


def _cut_blocks(length: int, groups: int):
    """Cut the bytes of the blocks to compare from their texts, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[int, list] = {}
            for doc, variant, text, blocks_ in zip(batch.column("doc").to_pylist(), batch.column("variant").to_pylist(), batch.column("row").field("text"), batch.column("compare").to_pylist(), strict=True):
                data = memoryview(text.as_buffer())
                for a, b, group in zip(*(c.tolist() for c in unpack(blocks_)), strict=True):
                    if group != SPLIT:
                        rows.setdefault(group, []).append((doc, variant, a, b, data[a:b]))
                        continue
                    for start, end, key in block_parts(data[a:b], length):
                        rows.setdefault(key % groups, []).append((doc, variant, a + start, a + end, data[a + start : a + end]))
            if rows:
                places = [pack(*np.array([r[:4] for r in x], np.int64).T) for x in rows.values()]
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array(places, pa.binary()), pa.array([b"".join(r[4] for r in x) for x in rows.values()], pa.binary())], ["bucket", "places", "data"])

    return run


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes.

    Returns the order, and where each run of suffixes with equal ``length`` bytes begins
    in it. ``data`` must go on for ``length`` + 8 bytes after the last start.
    """
    eight = _words(data, ">u8")
    order = np.argsort(eight[starts].astype(np.uint64), kind="stable")
    new = np.zeros(len(order) + 1, bool)
    new[runs(eight[starts[order]])] = True
    new[-1] = True

    def tied() -> tuple[np.ndarray, np.ndarray]:
        """Places in the order that aren't alone in their group, and the groups."""
        alone = new[:-1] & new[1:]
        at = np.flatnonzero(~alone)
        return at, np.cumsum(new[:-1])[at]

    def split(at, group, key) -> None:
        by = np.lexsort((key, group))
        order[at] = order[at][by]
        new[at[runs(group, key[by])]] = True

    depth = 8
    while depth < min(SHALLOW, length):  # multikey quicksort, eight bytes a step
        at, group = tied()
        key = eight[starts[order[at]] + depth].astype(np.uint64)
        if depth + 8 > length:
            key >>= np.uint64(8 * (depth + 8 - length))
        split(at, group, key)
        depth += 8
    at, group = tied()
    while len(at) and depth < length:  # blind tries, one branching byte of every group a step
        head = runs(group)
        sizes = stops(head, len(at)) - head
        mine = starts[order[at]]
        first = np.repeat(mine[head], sizes)
        common = np.full(len(at), length)
        for d in range(((length - 1 - depth) // 8) * 8 + depth, depth - 1, -8):
            differ = eight[mine + d].astype(np.uint64) ^ eight[first + d].astype(np.uint64)
            some = np.flatnonzero(differ)
            common[some] = d + (differ[some, None] < BYTE_LIMITS).sum(axis=1)  # plus the zero bytes in front
        branch = np.minimum.reduceat(common, head)
        live = np.repeat(branch < length, sizes)
        at, group, mine = at[live], group[live], mine[live]
        if not len(at):
            break
        split(at, group, data[mine + np.repeat(branch, sizes)[live]])
        alone = new[at] & new[at + 1]
        group = np.cumsum(new[:-1])[at][~alone]
        at = at[~alone]
    return order, np.flatnonzero(new[:-1])


def _sort_suffixes(length: int, buckets: int):
    """Sort the suffixes of each bucket's blocks and return the repeated spans."""

    def solve(places: list[bytes], data: list[bytes], found: Places) -> None:
        doc, variant, start, end = unpack_all(places)
        text = np.frombuffer(b"".join(data) + bytes(length + 8), np.uint8)
        sizes = end - start
        windows = sizes - length + 1
        block = np.repeat(np.arange(len(doc)), windows)
        offset = np.arange(len(block)) - np.repeat(np.cumsum(windows) - windows, windows)
        order, at = equal_suffixes(text, (np.cumsum(sizes) - sizes)[block] + offset, length)
        owner = doc[block[order]]
        least = np.repeat(np.minimum.reduceat(owner, at), stops(at, len(order)) - at)
        hit = np.sort(order[owner > least])
        b, o = block[hit], offset[hit]
        # Neighbouring windows of a block become one span.
        new = np.ones(len(hit), bool)
        new[1:] = (b[1:] != b[:-1]) | (o[1:] != o[:-1] + 1)
        first = np.flatnonzero(new)
        last = stops(first, len(hit)) - 1
        b, o, until = b[first], o[first], o[last] + length
        found.add(True, doc[b], variant[b], start[b] + o, start[b] + until)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, places, data, found = None, [], [], Places(buckets)
        for batch in batches:
            for bucket, place, piece in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if now is not None and bucket != now:
                    solve(places, data, found)
                    yield from found.send(FLUSH_BLOCKS)
                    places, data = [], []
                now = bucket
                places.append(place)
                data.append(piece)
        if now is not None:
            solve(places, data, found)
        yield from found.send()

    return run


def _joined(spans: list[bytes]) -> list[tuple[int, int]]:
    """Spans of one text from several packed values, merged."""
    start, end = unpack_all(spans)
    same = np.zeros(len(start), np.int64)
    return list(zip(*(c.tolist() for c in merge_spans(same, same, start, end)[2:]), strict=True))


def repeated_spans(docs: DataFrame, length: int = 50, hot: int = HOT_BLOCKS) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with ``spans`` to remove: packed, or null.

    More than ``hot`` different blocks under one hash are split before they are compared.
    Repeated doc_ids: their rows never remove bytes from each other. A null doc_id counts
    as larger than all others; a null or short text has no spans.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = parts * BUCKETS_PER_PARTITION
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    # Places in a text are told apart by doc_id, and where ids repeat, by a hash of the text too.
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    variant = (F.xxhash64("text").bitwiseAND(F.lit(0x7FFFFFFF)) if repeated else F.lit(0)).cast("int")
    texts = docs.where(F.octet_length("text") >= length).select(doc.alias("doc"), variant.alias("variant"), "text")
    together = lambda rows, step, out: rows.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(step, out)

    sent = texts.mapInArrow(_find_blocks(length, buckets), PLACES)
    met = together(together(sent, _match_blocks(length, buckets, hot), PLACES), _by_document, FOUND).checkpoint()
    # Both joins below take whole rows, so that Spark shuffles the texts only once.
    rows = docs.select(doc.alias("doc"), variant.alias("variant"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    cut = rows.join(met.where("compare is not null").drop("spans"), ["doc", "variant"]).mapInArrow(_cut_blocks(length, compared_groups(buckets)), "bucket int, places binary, data binary")
    compared = together(together(cut, _sort_suffixes(length, buckets), PLACES), _by_document, FOUND)
    every = met.where("spans is not null").unionByName(compared).groupBy("doc", "variant").agg(F.collect_list("spans").alias("spans"))
    return rows.join(every, ["doc", "variant"], "left")


def removal_digest(docs: DataFrame, length: int = 50, hot: int = HOT_BLOCKS) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and the SHA-256 of what is kept."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("row").flatten()
            out = []
            for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
                data = memoryview(text.as_buffer() if text.is_valid else b"")
                gone = _joined(spans) if spans else []
                digest, at = hashlib.sha256(), 0
                for a, b in [*gone, (len(data), len(data))]:
                    digest.update(data[at:a])
                    at = b
                out.append((len(data), sum(b - a for a, b in gone), len(gone), digest.hexdigest()))
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([r[k] for r in out], t) for k, t in enumerate(types))], names)

    found = repeated_spans(docs.select(F.col("doc_id").cast("long"), "text"), length, hot)
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _whole_characters(data: bytes, spans: list[tuple[int, int]]) -> str:
    """The kept text; a character that a span cuts through is kept whole."""
    out, at = [], 0
    for a, b in spans:
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        out.append(data[at:a])
        at = b
    return b"".join([*out, data[at:]]).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with the repeated bytes cut from ``text``, its other columns as they were."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = batch.column("row").flatten(), []
            for text, spans in zip(columns[place].to_pylist(), batch.column("spans").to_pylist(), strict=True):
                texts.append(_whole_characters(text.encode(), _joined(spans)) if spans else text)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    return repeated_spans(docs, length).mapInArrow(run, docs.schema)
