"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through an embedding:
a fingerprint becomes the vector of its one-bits in 32 segments of two bits.
The Manhattan distance of two vectors never exceeds the bit distance of
their fingerprints.  The coordinates are cut into more bands than bits may
differ, so that near vectors agree on some bands completely; a grid with a
cell for each content of such bands brings them together, the Manhattan
distance discards most strangers, and the bit distance decides.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components, cut_lineage

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The low bit of each two-bit segment.
LOW_BITS = 0x5555555555555555
#: Bands that near vectors must share to meet in a cell.
SHARED_BANDS = 3


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A text of fewer words is one shingle, a text without words gives 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip([0, *ends], ends[shingle - 1 :] or ends[-1:])]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k : k + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a null text is empty."""

    def mark(batches):
        for batch in batches:
            marks = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string"))
    return columns.mapInArrow(mark, "doc_id BIGINT, fingerprint BIGINT")


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def near_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_bits`` apart, each pair once."""
    bands = max_bits + SHARED_BANDS
    if max_bits < 0 or bands > 32:
        raise ValueError(f"max_bits must lie between 0 and {32 - SHARED_BANDS}")
    edges = [32 * i // bands for i in range(bands + 1)]
    masks = [sum(3 << 2 * k for k in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    chosen = list(combinations(range(bands), SHARED_BANDS))
    bits, next_bits, low = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), _long(LOW_BITS)
    one, two = bits.bitwiseXOR(next_bits).bitwiseAND(low), bits.bitwiseAND(next_bits).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    cells = F.array(
        *(
            F.struct(
                F.lit(n).alias("grid"),
                F.col("counts").bitwiseAND(_long(sum(masks[i] for i in picked))).alias("cell"),
                F.lit((1 << picked[-1]) - 1).alias("below"),
            )
            for n, picked in enumerate(chosen)
        )
    )
    points = marks.select("fingerprint").distinct().withColumn("counts", counts)
    points = points.select("fingerprint", "counts", F.inline(cells))
    left = points.select("grid", "cell", "below", F.col("fingerprint").alias("a"), F.col("counts").alias("ca"))
    right = points.select("grid", "cell", F.col("fingerprint").alias("b"), F.col("counts").alias("cb"))
    differ = F.col("ca").bitwiseXOR(F.col("cb"))
    odd = differ.bitwiseAND(low)
    even = F.shiftrightunsigned(differ, 1).bitwiseAND(low).bitwiseAND(F.bitwise_not(differ))
    manhattan = F.bit_count(odd) + 2 * F.bit_count(even)
    # A pair that shares more bands meets in several cells and counts in the first.
    same = sum(
        (F.when(differ.bitwiseAND(_long(m)) == 0, 1 << i).otherwise(0) for i, m in enumerate(masks[1:], 1)),
        F.when(differ.bitwiseAND(_long(masks[0])) == 0, 1).otherwise(0),
    )
    near = (
        (F.col("a") < F.col("b"))
        & (manhattan <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        & (F.bit_count(same.bitwiseAND(F.col("below"))) == SHARED_BANDS - 1)
    )
    # Spark judges the cells by the fingerprints they come from, of which they are
    # many times as many; without the hint it may send them all to every task.
    return left.join(right.hint("merge"), ["grid", "cell"]).where(near).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in.

    Returns ``(doc_id, fingerprint BIGINT, component_id)``.  Documents are in
    one group if a chain of fingerprints, each at most ``max_bits`` from the
    next, joins them; ``component_id`` is the group's smallest id, null if
    all its ids are null.  Texts without words have fingerprint 0 and are
    grouped like any other.  Repeated rows stay repeated; an empty table
    gives no rows; other columns are ignored.
    """
    marks = cut_lineage(fingerprints(docs, id_column, text_column, shingle))
    groups = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_fingerprints(marks, max_bits))
    rooted = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
