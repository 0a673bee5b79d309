"""Find benchmark passages in training documents, word substitutions included.

Texts become arrays of word hashes.  At every position of both sides a few
fixed masks each pick some of the next words and hash those alone, so words at
the places a mask ignores may differ.  Equal hashes pair a document position
with a passage position; the words around such a hit are then compared along
that alignment.

Passages shorter than a window have masks of their own: their words are cut
into two more parts than may differ, and each mask ignores as many parts as
words may differ, so one of them ignores exactly those.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a passage of full length that each mask looks at (1) and ignores (0).
MASKS = ("111101", "1101011", "10110011")
#: Most seeds that are sent to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters, marks and digits."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def short_masks(words: int, similarity: float) -> list[tuple[str, int]]:
    """Masks for a passage of few ``words``, and the word where each begins."""
    changed = words - ceil(similarity * words)
    bounds = [words * i // (changed + 2) for i in range(changed + 3)]
    found = []
    for ignored in combinations(range(changed + 2), changed):
        mask = ["1"] * words
        for part in ignored:
            mask[bounds[part] : bounds[part + 1]] = "0" * (bounds[part + 1] - bounds[part])
        if "1" in mask:
            found.append(("".join(mask).strip("0"), mask.index("1")))
    return found


def seed(mask: str, position: Column) -> Column:
    """Hash of the words that ``mask`` looks at from ``position``; null where it does not fit."""
    hashed = F.xxhash64(F.lit(mask), *(F.get("words", position + i) for i, bit in enumerate(mask) if bit == "1"))
    return F.when(position + len(mask) <= F.size("words"), hashed)


def seeds(words: DataFrame, masks: list[str], *kept: str) -> DataFrame:
    """``kept``, position and seed hash of every mask at every position of ``words``."""
    # No filter on the size: the optimizer would hash every text once more for it.
    last = F.size("words") - min(map(len, masks))
    places = words.select(*kept, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("position"))
    return places.select(
        *kept, "words", "position", F.explode(F.array(*(seed(m, F.col("position")) for m in masks))).alias("seed")
    )


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    similarity: float = 0.8,
) -> DataFrame:
    """Which documents hold which benchmark passages, and where.

    Returns one row for each such pair: ``(doc_id, item_id, first_word, matched_words,
    item_words)``, where ``first_word`` is the document word aligned with the
    passage's first (below 0 if the document begins inside it).  A pair
    counts if some ``window`` consecutive words of the passage, or all words
    of a shorter one, equal the aligned words of the document in a share of
    at least ``similarity``.  Null texts are empty, rows that share an id
    are one document, and an empty side gives no rows.
    """
    passages = benchmark.select(
        benchmark[item_id_column].alias("item_id"), word_hashes(benchmark[item_text_column]).alias("words")
    )
    lengths = [n for (n,) in passages.select(F.size("words")).where(F.size("words").between(1, window - 1)).distinct().collect()]
    short = {n: short_masks(n, similarity) for n in lengths}
    masks = sorted({*MASKS, *(mask for own in short.values() for mask, _ in own)})
    kept = "seed", "item_id", F.col("position").alias("item_position"), F.size("words").alias("item_words")
    probes = seeds(passages.where(F.size("words") >= window), list(MASKS), "item_id").select(*kept)
    for n, own in short.items():
        starts = F.array(*(F.struct(seed(m, F.lit(at)).alias("seed"), F.lit(at).alias("position")) for m, at in own))
        probes = probes.unionByName(passages.where(F.size("words") == n).select("*", F.inline(starts)).select(*kept))
    texts = docs.select(docs[id_column].alias("doc_id"), word_hashes(docs[text_column]).alias("words"))
    small = probes.count() <= BROADCAST_SEEDS
    first = F.col("position") - F.col("item_position")
    hits = seeds(texts, masks, "doc_id").join(F.broadcast(probes) if small else probes, "seed")
    hits = hits.select(
        "doc_id",
        "item_id",
        first.alias("first_word"),
        F.slice("words", F.greatest(first, F.lit(0)) + 1, "item_words").alias("around"),
    ).dropDuplicates(["doc_id", "item_id", "first_word"])

    passages = passages.withColumnRenamed("words", "passage").withColumnRenamed("item_id", "passage_id")
    aligned = hits.join(
        F.broadcast(passages) if small else passages, F.col("item_id").eqNullSafe(F.col("passage_id"))
    )
    equal = F.transform(
        "passage",
        lambda w, i: (
            F.coalesce(F.get("around", (i + F.least("first_word", F.lit(0))).cast("int")) == w, F.lit(False))
        ).cast("int"),
    )
    length = F.least(F.size("passage"), F.lit(window))
    full = F.exists(
        F.sequence(F.lit(1), F.size("equal") - length + 1),
        lambda i: F.aggregate(F.slice("equal", i, length), F.lit(0), lambda a, b: a + b) >= similarity * length,
    )
    found = aligned.withColumn("equal", equal).where(full)
    matched = F.aggregate("equal", F.lit(0), lambda a, b: a + b)
    best = found.select(
        "doc_id", "item_id", F.struct(matched.alias("m"), (-F.col("first_word")).alias("f"), F.size("passage").alias("n")).alias("hit")
    )
    best = best.groupBy("doc_id", "item_id").agg(F.max("hit").alias("hit"))
    return best.select(
        "doc_id",
        "item_id",
        (-F.col("hit.f")).alias("first_word"),
        F.col("hit.m").alias("matched_words"),
        F.col("hit.n").alias("item_words"),
    )
