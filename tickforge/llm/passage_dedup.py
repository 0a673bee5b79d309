"""Remove passages that already occur in an earlier document.

Texts are bytes.  Every stretch of ``length`` bytes is a prefix of a suffix;
to find equal ones, suffixes are dealt into buckets and each bucket is sorted
on its own, so memory is bound by one bucket.  The bucket of a suffix is the
smallest hash among the short byte strings in its first ``length`` bytes.
Equal stretches have equal buckets, neighbouring suffixes mostly share one,
and buckets that a single document fills are dropped before any text moves:
every task gets a table of bits in which the buckets of several texts are set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Bytes of the short strings whose smallest hash names a bucket.
GRAM = 16
#: Groups of buckets, by the upper bits of their names, and the bits below.
GROUPS = 1 << 10
NAME_BITS = 32
#: Most bits for the buckets of several texts.  Beyond an eighth as many such
#: buckets, more and more of the others look like them and move in vain.
SHARED_BITS = 1 << 29
#: Most numbers that are sent to every task; larger lists reach the texts by a shuffle.
BROADCAST_NUMBERS = 8_000_000
#: Names of buckets that a task gathers before it hands them on.
DEALT_NAMES = 2_000_000
#: Suffixes that a task sorts at once, unless a single bucket has more.
SORTED_SUFFIXES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all ``length``-byte strings in ``data``, by doubling."""
    power, factor, hashes = 1, _FACTOR, _BYTES[data]
    result, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & power:
                if result is None:
                    result = hashes
                else:
                    size = len(data) - done - power + 1
                    result = result[:size] * factor + hashes[done : done + size]
                done += power
            if power * 2 > length:
                break
            hashes = hashes[:-power] * factor + hashes[power:]
            power, factor = power * 2, factor * factor
        result = (result ^ result >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return result ^ result >> np.uint64(32)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])


def _runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of a text's suffixes, with the first and last suffix of each run that shares one."""
    names = smallest(rolling(data, GRAM), length - GRAM + 1) & np.uint64((GROUPS << NAME_BITS) - 1)
    starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    return names[starts].view(np.int64), starts, np.r_[starts[1:], len(names)] - 1


def _numbers(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False)


def _grouped(names: list[np.ndarray]) -> pa.RecordBatch:
    """``(part, names)``: for each group of buckets, what follows the group in their names, at most twice."""
    ordered = np.sort(np.concatenate(names))
    ordered = ordered[np.r_[True, True, ordered[2:] != ordered[:-2]][: len(ordered)]]
    edges = np.searchsorted(ordered, np.arange(GROUPS + 1) << NAME_BITS)
    buffers = [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ordered.astype(np.uint32))]
    columns = [pa.array(np.arange(GROUPS)), pa.Array.from_buffers(pa.binary(), GROUPS, buffers)]
    return pa.RecordBatch.from_arrays(columns, ["part", "names"]).filter(pa.array(np.diff(edges) > 0))


def _shared(batches):
    """Of ``(part, names)`` rows, the names that occur twice, once each."""
    found: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for part, names in zip(_numbers(batch, 0).tolist(), batch.column(1)):
            found.setdefault(part, []).append(np.frombuffer(names.as_buffer(), np.uint32))
    for part, lists in found.items():
        names = np.sort(np.concatenate(lists))
        twice = np.unique(names[1:][names[1:] == names[:-1]])
        if len(twice):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([twice.tobytes()], pa.binary())], ["part", "names"])


def _shared_bits(shared: DataFrame) -> np.ndarray:
    """A line of bits for each group, set where the lower bits of a shared name point."""
    count = shared.agg(F.sum(F.length("names"))).first()[0] or 0
    width = 64
    while width * GROUPS < min(2 * count, SHARED_BITS):  # eight bits for each name of four bytes
        width *= 2

    def mark(batches):
        for batch in batches:
            lines = []
            for names in batch.column(1):
                line = np.zeros(width, np.uint8)
                line[np.frombuffer(names.as_buffer(), np.uint32) & np.uint32(width - 1)] = 1
                lines.append(np.packbits(line, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.binary())], ["part", "names"])

    bits = np.zeros((GROUPS, width // 8), np.uint8)
    for batch in shared.mapInArrow(mark, "part BIGINT, names BINARY").toArrow().to_batches():
        for part, line in zip(_numbers(batch, 0).tolist(), batch.column(1)):
            bits[part] = np.frombuffer(line.as_buffer(), np.uint8)
    return bits


def _are_set(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each bucket's bit is set."""
    low = names & (8 * bits.shape[1] - 1)
    return (bits[names >> NAME_BITS, low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool)


def _repeats(batches, length: int):
    """Of ``(bucket, doc_id, start, data)`` rows, the stretches that a smaller id holds as well.

    Only the rows are held as a whole; their suffixes, which take many times
    the space, are sorted for some of the buckets at a time.
    """
    batches = [b for b in batches if b.num_rows]
    suffixes = sum(pc.sum(pc.binary_length(b.column(3))).as_py() - (length - 1) * b.num_rows for b in batches)
    parts = -(-suffixes // SORTED_SUFFIXES)
    for part in range(parts):
        yield from _repeats_at_once((b.filter(pa.array(_numbers(b, 0) % parts == part)) for b in batches), length)


def _repeats_at_once(batches, length: int):
    """The same for whole buckets that are sorted together."""
    hashes, ids, places = [], [], []
    for batch in batches:
        if batch.num_rows:
            texts = batch.column(3)
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            counts = np.diff(offsets) - length + 1
            first = np.repeat(offsets[:-1] - offsets[0], counts)
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes.append(rolling(data, length)[first + inside])
            ids.append(np.repeat(_numbers(batch, 1), counts))
            places.append(np.repeat(_numbers(batch, 2), counts) + inside)
    if not hashes:
        return
    hashes, ids, places = np.concatenate(hashes), np.concatenate(ids), np.concatenate(places)
    order = hashes.argsort(kind="stable")
    sorted_hashes = hashes[order]
    starts = np.flatnonzero(np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]])
    least = np.minimum.reduceat(ids[order], starts)
    again = np.zeros(len(ids), bool)
    again[order] = ids[order] > np.repeat(least, np.diff(np.r_[starts, len(ids)]))
    ids, places = ids[again], places[again]
    if len(ids):  # rows kept their order, so neighbours in a run are neighbours here
        starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)])
        stops = np.r_[starts[1:], len(ids)] - 1
        spans = places[starts] << 32 | places[stops] + length
        yield pa.RecordBatch.from_arrays([pa.array(ids[starts]), pa.array(spans)], ["doc_id", "number"])


def _with_lists(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with the sorted numbers that ``rows`` (doc_id, number) has for each."""
    lists = cut_lineage(rows.groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("numbers")))
    count = lists.agg(F.sum(F.size("numbers"))).first()[0] or 0
    return docs.join(F.broadcast(lists) if count <= BROADCAST_NUMBERS else lists, "doc_id", "left")


def without_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50
) -> DataFrame:
    """Each document without the bytes that earlier documents hold.

    Returns ``(doc_id, n_bytes, spans, kept)``: the removed ``[start, end)``
    spans, merged where they touch, and the bytes that are left.  A byte goes
    if a string of ``length`` bytes that covers it also occurs in a document
    with a smaller id; what other removals leave plays no part.  Null texts
    are empty.  Rows without an id keep everything and count for none; rows
    that share an id keep what they share.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM}")
    docs = docs.select(
        docs[id_column].cast("bigint").alias("doc_id"),
        F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary").alias("data"),
    )

    def deal(batches):
        names, count = [], 0
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) >= length:
                    names.append(np.unique(_runs(data, length)[0]))
                    count += len(names[-1])
                if count > DEALT_NAMES:
                    yield _grouped(names)
                    names, count = [], 0
        if names:
            yield _grouped(names)

    def cut(batches):
        for batch in batches:
            for doc_id, text in zip(_numbers(batch, 0), batch.column(1)):
                whole = text.as_buffer()
                if len(whole) < length:
                    continue
                runs = _runs(np.frombuffer(whole, np.uint8), length)
                wanted = _are_set(bits.value, runs[0])
                names, first, last = (column[wanted] for column in runs)
                view = memoryview(whole)
                parts = [bytes(view[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                ids = np.full(len(names), doc_id, np.int64)
                arrays = [pa.array(names), pa.array(ids), pa.array(first), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["bucket", "doc_id", "start", "data"])

    def remove(batches):
        for batch in batches:
            spans, left = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data, own = text.as_py(), []
                for run in runs.as_py() or ():
                    start, end = run >> 32, run & 0xFFFFFFFF
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    else:
                        own.append({"start": start, "end": end})
                edges = [0, *(x for s in own for x in (s["start"], s["end"])), len(data)]
                left.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64())
            arrays = [batch.column(0), sizes, pa.array(spans, kind), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "spans", "kept"])

    named = docs.where("doc_id IS NOT NULL")
    dealt = named.select("data").mapInArrow(deal, "part BIGINT, names BINARY").repartition("part")
    shared = cut_lineage(dealt.mapInArrow(_shared, "part BIGINT, names BINARY"))
    bits = docs.sparkSession.sparkContext.broadcast(_shared_bits(shared))
    parts = named.mapInArrow(cut, "bucket BIGINT, doc_id BIGINT, start BIGINT, data BINARY")
    repeated = parts.repartition("bucket").mapInArrow(
        lambda batches: _repeats(batches, length), "doc_id BIGINT, number BIGINT"
    )
    return _with_lists(docs, repeated).mapInArrow(
        remove, "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    )
