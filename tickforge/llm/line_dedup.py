"""Remove lines that repeat earlier ones, exactly or but for a few characters.

Two lines within ``edits`` edits of each other, one of them cut into
``edits + 1`` segments, share at least one segment.  Its place in the other
line can have moved only a little, by an amount that depends on both lengths
and on the segment's number.  So every distinct line is indexed by its own
segments and asks for those few substrings that a shorter or equally long
line's segments could match.  Lines that meet are compared by a banded
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Bits of the word that holds one column of the comparison.
WORD = 60
#: Letters whose counts in a line tell most strangers apart before they are compared.
COUNTED = "abcdefghijklmnopqrstuvwxyz"
#: The low bit of each letter's two-bit count.
LOW_BITS = sum(1 << 2 * i for i in range(len(COUNTED)))
#: Most numbers that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without_equal_end(pair: Column, edits: int, left: bool, steps: int = 16) -> Column:
    """Both strings without most of what they begin (or end) with in common.

    That leaves their distance as it is; more than ``edits`` characters stay.
    """
    a, b = pair["a"], pair["b"]
    spare = F.least(F.length(a), F.length(b)) - edits - 1
    common = F.lit(0)
    for i in range(1, steps + 1):
        size = (spare * i / steps).cast("int")
        same = F.left(a, size) == F.left(b, size) if left else F.right(a, size) == F.right(b, size)
        common = F.greatest(common, F.when(same, size).otherwise(0))

    def rest(text: Column, size: Column) -> Column:
        kept = F.length(text) - size
        return F.right(text, kept) if left else F.left(text, kept)

    return _bind(common, lambda size: F.struct(rest(a, size).alias("a"), rest(b, size).alias("b")))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and substitutions apart.

    Both must be longer than ``edits``.  A column of the edit-distance table
    is kept as two words, the places where it rises and where it falls, and
    only rows within ``edits`` of the diagonal can match.
    """

    def long(n: int) -> Column:
        return F.lit(n).cast("bigint")

    every, top, below = (1 << WORD) - 1, 1 << (WORD - 1), 1 << (WORD - 2)
    start = F.struct(
        long(every ^ ((1 << (WORD - 1 - edits)) - 1)).alias("up"),
        long(0).alias("down"),
        long(edits).alias("distance"),
        long(below).alias("last"),
    )

    def step(rows: Column, columns: Column, state: Column, i: Column) -> Column:
        letter = F.get(columns, i)
        match = long(0)
        for r in range(2 * edits + 1):
            row = i + (r - edits)
            same = (row >= 0) & F.coalesce(F.get(rows, F.greatest(row, F.lit(0))) == letter, F.lit(False))
            match = match + F.when(same, long(1 << (WORD - 1 - 2 * edits + r))).otherwise(long(0))
        up, down, inside = state["up"], state["down"], i + edits < F.size(rows)
        diagonal = _bind(
            match, lambda m: (m.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(m).bitwiseOR(down).bitwiseAND(long(every))
        )
        return _bind(diagonal, lambda d: advance(d, up, down, state, inside))

    def advance(diagonal: Column, up: Column, down: Column, state: Column, inside: Column) -> Column:
        right_up = down.bitwiseOR(F.bitwise_not(diagonal.bitwiseOR(up)).bitwiseAND(long(every)))
        right_down = diagonal.bitwiseAND(up)
        moved = F.shiftright(diagonal, 1)
        along = F.when(diagonal.bitwiseAND(long(top)) == 0, 1).otherwise(0)
        across = F.when(right_up.bitwiseAND(state["last"]) != 0, 1).otherwise(0) - F.when(
            right_down.bitwiseAND(state["last"]) != 0, 1
        ).otherwise(0)
        return F.struct(
            right_down.bitwiseOR(F.bitwise_not(moved.bitwiseOR(right_up)).bitwiseAND(long(every))).alias("up"),
            moved.bitwiseAND(right_up).alias("down"),
            (state["distance"] + F.when(inside, along).otherwise(across)).alias("distance"),
            F.when(inside, state["last"]).otherwise(F.shiftright(state["last"], 1)).alias("last"),
        )

    def compare(pair: Column) -> Column:
        rows, columns = pair["a"], pair["b"]
        places = F.sequence(F.lit(0), F.size(columns) - 1)
        return F.aggregate(places, start, lambda state, i: step(rows, columns, state, i), lambda s: s["distance"])

    def letters(pair: Column) -> Column:
        return F.struct(F.split(pair["a"], "").alias("a"), F.split(pair["b"], "").alias("b"))

    pair = F.struct(a.alias("a"), b.alias("b"))
    pair = _bind(pair, lambda whole: _without_equal_end(whole, edits, left=True))
    pair = _bind(pair, lambda whole: _without_equal_end(whole, edits, left=False))
    distance = _bind(_bind(pair, letters), compare)
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (distance <= edits)


def _shares_parts(a: Column, b: Column, edits: int, parts: int = 12) -> Column:
    """A cheap condition that all strings within ``edits`` edits fulfil.

    Every edit spoils at most one part of ``a``; the others occur in ``b``
    at most ``edits`` characters from their own place.
    """
    found = F.lit(0)
    for i in range(parts):
        begin = (F.length(a) * i / parts).cast("int")
        size = (F.length(a) * (i + 1) / parts).cast("int") - begin
        around = F.substring(b, F.greatest(begin + 1 - edits, F.lit(1)), size + 2 * edits)
        found = found + F.contains(around, F.substring(a, begin + 1, size)).cast("int")
    return found >= parts - edits


def _letter_counts(line: Column) -> Column:
    """Counts of the letters, modulo 4, and the length, modulo 128, side by side in one number."""
    total = F.shiftleft(F.length(line).cast("bigint").bitwiseAND(F.lit(127)), 2 * len(COUNTED))
    for i, letter in enumerate(COUNTED):
        count = (F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))).cast("bigint")
        total = total.bitwiseOR(F.shiftleft(count.bitwiseAND(F.lit(3)), 2 * i))
    return total


def _gray(counts: Column) -> Column:
    """The counts in Gray code, where a letter more or less changes one bit; the length stays."""
    return counts.bitwiseXOR(F.shiftright(counts, 1).bitwiseAND(F.lit(LOW_BITS)))


def _counts_apart(a: Column, b: Column) -> Column:
    """By how much the counts differ in all; an edit changes at most two of them by one."""
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(3 * LOW_BITS)))


def _substrings(line: Column, edits: int) -> list[Column]:
    """Hashes of a line's own ``edits + 1`` segments, then of the others it asks for."""
    length, parts = F.length(line), edits + 1
    own, others = [], []
    for shorter in range(edits + 1):
        total = length - shorter
        for i in range(parts):
            begin = (total * i / parts).cast("int")
            size = (total * (i + 1) / parts).cast("int") - begin
            lowest = max(-i, shorter - (edits - i))
            highest = min(i, shorter + (edits - i))
            for shift in range(lowest, highest + 1):
                found = F.xxhash64(F.substring(line, begin + 1 + shift, size), total, F.lit(i))
                (own if shorter == shift == 0 else others).append(found)
    return own + others


def is_blank(line: Column) -> Column:
    """Whether a line holds white space only, such as the end of a CR LF line."""
    return ~line.rlike(r"(?U)\S")


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(doc_id, line_no, line)`` of every line that is not blank."""
    lines = F.split(F.coalesce(docs[text_column].cast("string"), F.lit("")), "\n")
    found = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("bigint").alias("doc_id"), F.posexplode(lines).alias("line_no", "line")
    )
    return found.where(~is_blank(F.col("line")))


def _small_side(numbers: DataFrame) -> DataFrame:
    """A table of one number a row, computed now, to broadcast if it is small enough."""
    numbers = cut_lineage(numbers)
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers


def kept_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    edits: int = 2,
    least_length: int = 24,
) -> DataFrame:
    """``(doc_id, kept)``: the numbers from 0 of the lines that each document keeps.

    A line goes if an earlier one, by document id and then by line, is equal
    or, where both have ``least_length`` characters or more, at most
    ``edits`` edits away.  Blank lines are neither compared nor listed.
    Documents that keep no line, and those without an id, are left out; rows
    that share an id keep the same lines.
    """
    if least_length <= edits:
        raise ValueError("least_length must exceed edits")
    lines = _lines(docs, id_column, text_column)
    key = F.xxhash64("line", F.length("line")).alias("key")
    hashes = _substrings(F.col("line"), edits)
    found = lines.select(
        key,
        F.struct("doc_id", "line_no").alias("place"),
        *(F.when(F.length("line") >= least_length, h).alias(f"h{i}") for i, h in enumerate(hashes)),
    )
    hashed = [f"h{i}" for i in range(len(hashes))]
    own = hashed[: edits + 1]
    distinct = cut_lineage(found.groupBy("key").agg(*(F.min(c).alias(c) for c in ("place", *hashed))))

    # Most lines share no substring with any other; only the rest are read again and compared.
    asked = distinct.select(
        "key", F.inline(F.array(*(F.struct(F.col(c).alias("h"), F.lit(c in own).alias("own")) for c in hashed)))
    ).where("h IS NOT NULL")
    shared = asked.groupBy("h").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("own").alias("own"))
    shared = _small_side(shared.where("low <> high AND own").select("h"))
    wanted = _small_side(asked.join(shared, "h").select("key").distinct())
    texts = lines.select(key, "line").join(wanted, "key").groupBy("key").agg(F.min("line").alias("line"))
    texts = texts.join(distinct.join(wanted, "key"), "key").withColumn("letters", _letter_counts(F.col("line")))
    texts = cut_lineage(texts.withColumn("letters", _gray(F.col("letters"))))

    def exploded(name: str, columns: list[str]) -> DataFrame:
        return texts.select(F.col("key").alias(name), F.col("letters").alias(f"letters_{name}"), F.explode(F.array(*columns)).alias("h"))

    alike = _counts_apart(F.col("letters_a"), F.col("letters_b")) <= 2 * edits
    # Lines of one length ask for each other; one of the two meetings is enough.
    length_a, length_b = (F.shiftright(c, 2 * len(COUNTED)) for c in ("letters_a", "letters_b"))
    once = (F.col("a") < F.col("b")) | ((length_a != length_b) & (F.col("a") != F.col("b")))
    met = exploded("a", own).join(exploded("b", hashed), "h").where(once & alike)
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = texts.select(F.col("key").alias("a"), F.col("line").alias("line_a"), F.col("place").alias("place_a"))
    second = texts.select(F.col("key").alias("b"), F.col("line").alias("line_b"), F.col("place").alias("place_b"))
    pair = F.col("line_a"), F.col("line_b"), edits
    near = met.join(first, "a").join(second, "b").where(_shares_parts(*pair) & within_edits(*pair))
    later = near.select(F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b")).alias("key"))

    kept = distinct.select("key", "place.*").join(later.distinct(), "key", "left_anti")
    return kept.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("kept"))


def without_repeats(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the lines that ``kept`` lists, and blank ones, in their texts.

    ``kept`` comes from ``kept_lines`` on the same documents.  Every row
    stays; a document whose lines all repeat others has only blank lines
    left.  Texts without an id are unchanged, null texts stay null.
    """
    listed = kept.select(F.col("doc_id").alias("__id"), F.col("kept").alias("__kept"))
    joined = docs.join(listed, docs[id_column] == F.col("__id"), "left")
    lines = F.split(docs[text_column].cast("string"), "\n")
    stays = F.filter(lines, lambda line, i: is_blank(line) | F.coalesce(F.array_contains("__kept", i), F.lit(False)))
    text = F.when(docs[id_column].isNull(), docs[text_column]).otherwise(F.array_join(stays, "\n"))
    return joined.select(*(text.alias(c) if c == text_column else docs[c] for c in docs.columns))
