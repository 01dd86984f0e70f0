"""Remove passages that an earlier document already holds, found by sorting suffixes.

Every window of ``width`` bytes is filed under the rarest-looking short gram
inside it, so equal windows of any two documents meet in one task, and
neighbouring windows under one gram travel as one segment. Hashes of the grams
travel first; bytes follow only for grams that two documents hold. A task sorts the
suffixes that start its windows in two steps: a multikey quicksort on eight-byte
symbols to a shallow depth, then blind tries for the groups that still share a
prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 50
GRAM = 16
SHALLOW = 16
# Texts are cut in small chunks, which bounds a task's memory, and packed in larger ones, which packs better.
CHUNK_BYTES = 1_000_000
PACKED_BYTES = 8_000_000

ROWS_AT_ONCE = 40_000
# A task unpacks one bucket at a time, so buckets grow in number with the texts, not in size.
BUCKET_BYTES = 16_000_000
# A bucket is told by the high half of a gram's hash. The low half tells its grams apart; a chance match costs bytes, not results.
_GRAMS = pa.schema([("gram", pa.uint32()), ("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32())])
_SCHEMA = pa.schema([("segment", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.int32()),
                     ("start", pa.int32()), ("size", pa.int32())])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts like the bytes."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _binary(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[_ranges(starts, sizes)])])


def cut_segments(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and gram of the segments of concatenated texts; no segment crosses a bound."""
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    if len(data) < width:
        return none
    words = _words(data)
    mixed = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    # High half: the gram's hash; low half: its place, so that the leftmost of equal grams wins.
    low = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)
    span, reach = width - GRAM + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[:reach - span], low[span - reach:])
    sizes = np.diff(bounds)
    inside = _ranges(bounds[:-1], np.maximum(sizes - width + 1, 0))
    if not len(inside):
        return none
    at = low[inside]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(inside) != 1)]))
    last = np.concatenate([new[1:], [len(at)]]) - 1
    # The smallest of many hashes is always low; mixed again, grams spread evenly over buckets.
    gram = mixed[(at[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)] * np.uint64(0x9E3779B97F4A7C15)
    gram = (gram ^ (gram >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return inside[new], inside[last] - inside[new] + width, gram


def _first_holder(segments: pa.Array, doc_id: np.ndarray) -> np.ndarray:
    """For every segment the smallest document that holds an equal one."""
    code = segments.dictionary_encode().indices.to_numpy()
    first = np.full(code.max() + 1 if len(code) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, code, doc_id)
    return first[code]


def _packed(gram: np.ndarray, table: pa.Table, buckets: int) -> pa.RecordBatch:
    """One compressed row for each bucket, a range of grams; inside it documents keep their order, which packs best."""
    bucket = ((gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    table = table.take(pa.array(order))
    bucket, first = np.unique(bucket[order], return_index=True)
    blobs = []
    for begin, end in zip(first, [*first[1:], len(gram)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table.slice(begin, end - begin).combine_chunks())
        blobs.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(blobs, pa.binary())], names=["bucket", "packed"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Texts of about a chunk joined together, their bounds, and their rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["bytes"]), 0).to_numpy().astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = min(int(np.searchsorted(ends, before + CHUNK_BYTES)) + 1, len(ends))
            rows = batch.slice(first, last - first)
            yield np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8), np.concatenate([[0], ends[first:last] - before]), rows
            first = last


def _grams(width: int, buckets: int):
    """Hash and place of the gram of every segment, without the bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held, size = [], [], 0
        for data, bounds, rows in _chunks(batches):
            start, _, gram = cut_segments(data, bounds, width)
            grams.append(gram)
            doc = np.searchsorted(bounds, start, side="right") - 1
            held.append(pa.table([pa.array(gram.astype(np.uint32)), rows["doc_id"].take(pa.array(doc)), rows["text_key"].take(pa.array(doc)),
                                  pa.array((start - bounds[doc]).astype(np.int32))], schema=_GRAMS))
            size += len(data)
            if size >= PACKED_BYTES:
                yield _packed(np.concatenate(grams), pa.concat_tables(held), buckets)
                grams, held, size = [], [], 0
        if held:
            yield _packed(np.concatenate(grams), pa.concat_tables(held), buckets)
    return run


def _by_bucket(of_bucket):
    """Hand the packed tables of one bucket after the other to ``of_bucket``; rows come sorted by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for bucket, blob in zip(batch["bucket"].to_pylist(), batch["packed"]):
                if bucket != last and held:
                    yield from of_bucket(held)
                    held = []
                held.append(blob.as_py())
                last = bucket
        if held:
            yield from of_bucket(held)
    return run


def _shared(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Places of the segments whose gram stands in more than one document."""
    table = pa.concat_tables([pa.ipc.open_stream(blob).read_all() for blob in blobs])
    gram, doc = table["gram"].to_numpy(), table["doc_id"].to_numpy()
    order = np.argsort(gram)
    first = np.flatnonzero(np.concatenate([[True], gram[order[1:]] != gram[order[:-1]]])) if len(gram) else order
    if not len(first):
        return
    several = np.minimum.reduceat(doc[order], first) < np.maximum.reduceat(doc[order], first)
    places = np.sort(order[np.repeat(several, np.diff(np.concatenate([first, [len(gram)]])))])
    yield from table.select(["doc_id", "text_key", "start"]).take(pa.array(places)).to_batches()


def _segments(width: int, buckets: int):
    """Segments at the given starts. One that a smaller document of the same chunk holds is settled here and sent without bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held, size = [], [], 0
        for data, bounds, rows in _chunks(b.filter(pc.is_valid(b["starts"])) for b in batches):
            ids, keys = rows["doc_id"].to_numpy(), rows["text_key"].to_numpy()
            wanted = np.zeros(len(data), bool)
            wanted[rows["starts"].flatten().to_numpy() + np.repeat(bounds[:-1], pc.list_value_length(rows["starts"]).to_numpy())] = True
            start, length, gram = (part[wanted[cut[0]]] for cut in [cut_segments(data, bounds, width)] for part in cut)
            doc = np.searchsorted(bounds, start, side="right") - 1
            segments = _binary(data, start, length)
            known = _first_holder(segments, ids[doc]) < ids[doc]
            open_, done = np.flatnonzero(~known), np.flatnonzero(known)
            begin, end, owner = join_ranges(start[done], start[done] + length[done], doc[done])
            owner, places = np.concatenate([doc[open_], owner]), np.concatenate([start[open_], begin])
            held.append(pa.table([pa.concat_arrays([segments.take(pa.array(open_)), pa.nulls(len(begin), pa.binary())]), pa.array(ids[owner]),
                                  pa.array(keys[owner]), pa.array((places - bounds[owner]).astype(np.int32)),
                                  pa.array(np.concatenate([length[open_], end - begin]).astype(np.int32))], schema=_SCHEMA))
            spread = (begin + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            grams.append(np.concatenate([gram[open_], spread]))
            size += len(data)
            if size >= PACKED_BYTES:
                yield _packed(np.concatenate(grams), pa.concat_tables(held), buckets)
                grams, held, size = [], [], 0
        if held:
            yield _packed(np.concatenate(grams), pa.concat_tables(held), buckets)
    return run


def join_ranges(start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching ranges of one owner; ranges must be sorted by owner and start."""
    if not len(start):
        return start, end, owner
    lift = np.cumsum(np.concatenate([[0], owner[1:] != owner[:-1]])) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lift)
    new = np.flatnonzero(np.concatenate([[True], (start + lift)[1:] > reach[:-1]]) | np.concatenate([[True], owner[1:] != owner[:-1]]))
    last = np.concatenate([new[1:], [len(start)]]) - 1
    return start[new], (reach - lift)[last], owner[new]


class BlindTrie:
    """Orders strings of one length by branching bytes alone.

    An inner node is [depth, children by byte]; a leaf is [string, members].
    A search follows the bytes at the branching depths without looking at
    those between, and compares with one leaf to find the true common prefix.
    """

    def __init__(self):
        self.root: list | None = None

    def add(self, text: bytes, member: int) -> None:
        if self.root is None:
            self.root = [text, [member]]
            return
        node = self.root
        while isinstance(node[0], int):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(member)
            return
        other = node[0]
        depth = next(k for k in range(len(text)) if text[k] != other[k])
        parent, node = None, self.root
        while isinstance(node[0], int) and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        leaf = [text, [member]]
        if isinstance(node[0], int) and node[0] == depth:
            node[1][text[depth]] = leaf
            return
        fork = [depth, {other[depth]: node, text[depth]: leaf}]
        if parent is None:
            self.root = fork
        else:
            parent[1][text[parent[0]]] = fork

    def classes(self) -> Iterator[list[int]]:
        """Members of equal strings, in the order of the strings."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if isinstance(node[0], int):
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                yield node[1]


def sort_windows(data: bytes, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``at`` in the order of the ``width`` bytes that follow, and a class number equal for equal bytes."""
    words = _words(np.frombuffer(data + bytes(8), np.uint8))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, SHALLOW, 8):
        symbol = words[at[order] + depth]
        step = np.lexsort((symbol, group))
        order, group, symbol = order[step], group[step], symbol[step]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (symbol[1:] != symbol[:-1])]))
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(group)]]))
    new = np.zeros(len(at), bool)
    new[first] = True
    for begin, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        trie = BlindTrie()
        for member in order[begin:begin + size].tolist():
            p = int(at[member])
            trie.add(data[p + SHALLOW:p + width], member)
        k = begin
        for members in trie.classes():
            order[k:k + len(members)] = members
            new[k] = True
            k += len(members)
    return order, np.cumsum(new) - 1


def _repeats_of(table: pa.Table, width: int) -> pa.RecordBatch:
    """Byte ranges of the segments in ``table`` that a smaller document holds too."""
    segments = table["segment"].combine_chunks()
    doc, key, start, size = (table[c].to_numpy() for c in ("doc_id", "text_key", "start", "size"))
    start, size = start.astype(np.int64), size.astype(np.int64)
    whole = _first_holder(segments, doc) < doc
    # Equal segments are settled; windows are sorted once for each different segment.
    left = np.flatnonzero(~whole)
    code = segments.take(pa.array(left)).dictionary_encode()
    kind, owner = code.indices.to_numpy(), np.zeros(len(code.dictionary), np.int64)
    owner[kind] = doc[left]
    lengths = np.diff(np.frombuffer(code.dictionary.buffers()[1], np.int32, len(owner) + 1)).astype(np.int64)
    data = b"".join(code.dictionary.to_pylist())
    base = np.cumsum(lengths) - lengths
    at = _ranges(base, lengths - width + 1)
    order, same = sort_windows(data, at, width)
    window_owner = np.repeat(owner, lengths - width + 1)
    first = np.full(same[-1] + 1 if len(same) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, same, window_owner[order])
    hit = np.sort(at[order[first[same] < window_owner[order]]])
    inside = np.searchsorted(base, hit, side="right") - 1
    begin, end, held_by = join_ranges(hit, hit + width, inside)
    # Hand each range to every place of its segment.
    places = np.argsort(kind, kind="stable")
    count = np.bincount(kind, minlength=len(owner))
    row = left[places[_ranges((np.cumsum(count) - count)[held_by], count[held_by])]]
    begin, end = np.repeat(begin - base[held_by], count[held_by]), np.repeat(end - base[held_by], count[held_by])
    rows = np.concatenate([np.flatnonzero(whole), row])
    begin = np.concatenate([np.zeros(whole.sum(), np.int64), begin]) + start[rows]
    end = np.concatenate([size[whole], end]) + start[rows]
    return _spans(doc[rows], key[rows], begin, end)


def _spans(doc, key, begin, end) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(key), pa.array(begin << 32 | end)], names=["doc_id", "text_key", "span"])


def _repeats(width: int):
    """Work through the segments of a bucket in whole grams."""
    def of_bucket(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables([pa.ipc.open_stream(blob).read_all() for blob in blobs])
        settled = table.filter(pc.is_null(table["segment"]))
        start = settled["start"].to_numpy().astype(np.int64)
        yield _spans(settled["doc_id"].to_numpy(), settled["text_key"].to_numpy(), start, start + settled["size"].to_numpy())
        table, grams = table.filter(pc.is_valid(table["segment"])), []
        for begin in range(0, len(table), ROWS_AT_ONCE // 4):
            part = table.slice(begin, ROWS_AT_ONCE // 4)
            bounds = np.concatenate([[0], np.cumsum(part["size"].to_numpy().astype(np.int64))])
            grams.append(cut_segments(np.frombuffer(b"".join(part["segment"].to_pylist()), np.uint8), bounds, width)[2])
        if not grams:
            return
        gram, begin = np.concatenate(grams), 0
        order = np.argsort(gram, kind="stable")
        gram = gram[order]
        while begin < len(gram):
            end = int(np.searchsorted(gram, gram[min(begin + ROWS_AT_ONCE, len(gram)) - 1], side="right"))
            yield _repeats_of(table.take(pa.array(order[begin:end])), width)
            begin = end
    return of_bucket


def _without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    out = []
    for text, packed in zip(texts, found):
        if packed is None or not len(packed):
            out.append(([], text))
            continue
        packed = np.sort(np.asarray(packed, np.int64))
        begin, end, _ = join_ranges(packed >> 32, packed & 0xFFFFFFFF, np.zeros(len(packed), np.int64))
        edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(text)]
        out.append(([{"start": s, "end": e} for s, e in zip(begin.tolist(), end.tolist())],
                    b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    return pd.DataFrame(out, columns=["spans", "kept"])


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_bytes, spans (removed byte ranges) and kept (the other bytes) of every document.

    A byte goes when a string of ``width`` bytes around it also starts in a
    document with a smaller ``doc_id``. Texts are judged as given, not by what
    is left of them. NULL text is empty; a row without ``doc_id`` keeps its text
    and takes nothing from others; rows that share an id never remove each other.
    ``width`` is at least 32.
    """
    if width < 2 * SHALLOW:
        raise ValueError("width must be at least 32 bytes")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("text_key"), text.cast("binary").alias("bytes"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    in_buckets = lambda packed: packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    long_enough = rows.where(F.col("doc_id").isNotNull() & (F.length("bytes") >= width))
    grams = in_buckets(long_enough.mapInArrow(_grams(width, buckets), "bucket int, packed binary"))
    shared = grams.mapInArrow(_by_bucket(_shared), "doc_id long, text_key int, start int")
    starts = shared.groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts"))
    # Both joins below are left joins of the same rows, so the texts are shuffled once.
    segments = in_buckets(rows.join(starts, ["doc_id", "text_key"], "left").mapInArrow(_segments(width, buckets), "bucket int, packed binary"))
    spans = segments.mapInArrow(_by_bucket(_repeats(width)), "doc_id long, text_key int, span long")
    found = spans.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("found"))
    without = F.pandas_udf(_without, "spans array<struct<start:long,end:long>>, kept binary")
    joined = rows.join(found, ["doc_id", "text_key"], "left").withColumn("out", without("bytes", "found"))
    return joined.select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), "out.spans", "out.kept")
