"""Ranked lexical search over documents grouped by their length normaliser.

Documents whose normaliser is equal form a stratum.  Within it a term's part of
the score depends on how often it occurs and on nothing else, so it is worked
out once for each frequency, and the highest frequency of each term bounds the
score of every document in the stratum.  Queries visit strata by that bound,
highest first, and stop where it falls short of the documents already found.
All arithmetic is in whole numbers, so scores are exact and ties are real.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: ASCII letters and digits, letters in lower case; other ASCII characters separate terms, all others belong to them.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Distinct terms, summed over queries, that are looked up in one pass over the documents.
PASS_TERMS = 1_000_000
#: Postings that one task holds at a time.
SHELF_POSTINGS = 8_000_000
HITS = "item BIGINT, doc_id BIGINT, score BIGINT"


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Stratum(NamedTuple):
    """Documents of one normaliser: postings by term, then by how often it occurs."""

    docs: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    impacts: np.ndarray

    @property
    def best(self) -> np.ndarray:
        """The largest impact of each term: that of its last posting."""
        return self.impacts[self.starts[1:] - 1]


def build_stratum(normaliser: int, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Stratum:
    """A stratum from documents with ``sizes`` distinct terms each, and the terms' numbers and frequencies."""
    order = np.lexsort((counts, terms))
    places, terms, counts = np.repeat(np.arange(len(docs)), sizes)[order], terms[order], counts[order].astype(np.int64)
    frequencies, which = np.unique(counts, return_inverse=True)
    impacts = (1_000_000_000 * frequencies) // (1000 * frequencies + 20 * normaliser)
    first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, np.int64)
    return Stratum(docs, terms[first], np.append(first, len(terms)), places, impacts[which])


class Ranking:
    """The ``top`` best documents of a query so far: highest score first, ties to the smaller id."""

    def __init__(self, top: int):
        self.top, self.scores, self.docs = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        chosen = np.flatnonzero(scores >= self.least())
        if len(chosen):
            scores, docs = np.append(self.scores, scores[chosen]), np.append(self.docs, docs[chosen])
            order = np.lexsort((docs, -scores))[: self.top]
            self.scores, self.docs = scores[order], docs[order]


def visit(strata: list[Stratum], terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, ranking: Ranking) -> None:
    """Score a query's ``terms`` in each stratum that can still hold a document for its ranking."""
    for s in np.argsort(-bounds, kind="stable").tolist():
        if bounds[s] < ranking.least():
            break
        stratum = strata[s]
        at = np.searchsorted(stratum.terms, terms)
        held = np.flatnonzero(stratum.terms[np.minimum(at, len(stratum.terms) - 1)] == terms)
        starts = stratum.starts[at[held]]
        lengths = stratum.starts[at[held] + 1] - starts
        # The postings of all terms, one after another.
        postings = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        scores = np.zeros(len(stratum.docs), np.int64)
        np.add.at(scores, stratum.places[postings], np.repeat(weights[held], lengths) * stratum.impacts[postings])
        ranking.add(scores, stratum.docs)


def search_shelf(strata: list[Stratum], queries: list[tuple[np.ndarray, np.ndarray]], rankings: list[Ranking]) -> None:
    """Let all queries visit the strata that a task holds."""
    strata = [s for s in strata if len(s.terms)]
    if not strata:
        return
    width = 1 + max(int(s.terms[-1]) for s in strata)
    for k in range(0, len(strata), 256):
        part = strata[k : k + 256]
        best = np.zeros((max(width, max((int(t.max(initial=0)) + 1 for t, _ in queries), default=0)), len(part)), np.int64)
        for column, stratum in enumerate(part):
            best[stratum.terms, column] = stratum.best
        for (terms, weights), ranking in zip(queries, rankings):
            visit(part, terms, weights, weights @ best[terms], ranking)


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: all terms of a document, and which of the ``numbers`` it holds how often."""
    wanted = numbers.keys()

    def count(batches):
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                held = Counter(found)
                lengths.append(len(found))
                both = held.keys() & wanted
                terms += [numbers[t] for t in both]
                counts += [held[t] for t in both]
                sizes.append(len(terms))
            offsets = pa.array(sizes, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id BIGINT, n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>")


def _rank_items(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """The best documents, by each task, for numbered queries with distinct terms."""
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in items for t in terms}))}
    index = cut_lineage(count_terms(docs, numbers).where("n > 0"))
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    weigh = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("count") + 1)))
    weights = np.zeros(max(len(numbers), 1), np.int64)
    for term, weight in held.select("term", weigh).collect():  # at most PASS_TERMS, or one query's terms
        weights[term] = weight
    queries = []
    for _, terms in items:
        found = np.array(sorted(numbers[t] for t in terms), np.int64)
        found = found[weights[found] > 0]
        queries.append((found, weights[found]))

    def search(batches):
        rankings, strata, parts, postings, current = [Ranking(top) for _ in items], [], [], 0, None

        def close() -> None:
            if parts:
                docs, sizes, terms, counts = (np.concatenate(c) for c in zip(*parts))
                strata.append(build_stratum(current, docs, sizes, terms, counts))
                parts.clear()

        for batch in batches:
            strata_of = batch["m"].to_numpy()
            ends = np.append(np.flatnonzero(strata_of[1:] != strata_of[:-1]) + 1, len(strata_of)) if len(strata_of) else []
            start = 0
            for end in np.array(ends, np.int64).tolist():
                rows = batch.slice(start, end - start)
                if strata_of[start] != current or postings > SHELF_POSTINGS:
                    close()
                    current = int(strata_of[start])
                if postings > SHELF_POSTINGS:
                    search_shelf(strata, queries, rankings)
                    strata, postings = [], 0
                flat = [rows[c].flatten().to_numpy() for c in ("terms", "counts")]
                parts.append((rows["doc_id"].to_numpy(), rows["terms"].value_lengths().to_numpy(), *flat))
                postings += len(flat[0])
                start = end
        close()
        search_shelf(strata, queries, rankings)
        for (item, _), ranking in zip(items, rankings):
            if len(ranking.docs):
                columns = [np.full(len(ranking.docs), item), ranking.docs, ranking.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    normaliser = F.expr(f"50 + (50 * n * {documents}L) div {max(length, 1)}L")
    spread = F.xxhash64("doc_id")
    strata = index.where(F.size("terms") > 0).select("doc_id", normaliser.alias("m"), "terms", "counts")
    # The hash splits strata that are too large for one task.
    strata = strata.withColumn("spread", spread).repartitionByRange("m", "spread").sortWithinPartitions("m").drop("spread")
    return strata.mapInArrow(search, HITS)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents for the text of each row of ``items``.

    Returns ``(item_id, rank, doc_id, score)``, best first, equal scores by
    smaller id; documents without a common term or without an id are left out.  Terms are runs of letters, digits and characters beyond
    ASCII, with A-Z in lower case; a null text has none and takes no part, nor
    does an empty one.  A query's repeated terms count once.  Repeated
    documents each have a place, and so do repeated items and those without an
    id.  Of an empty table nothing is returned.

    A document must fit into memory as its terms and their counts.  Queries
    are looked up in passes of ``PASS_TERMS`` terms, each over all documents.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    asked = cut_lineage(
        items.select(items[item_column].alias("item_id"), items[item_text_column].cast("string").alias("text"))
        .where("text IS NOT NULL")
        .withColumn("item", F.monotonically_increasing_id())
    )
    # No text has more terms than half its bytes, rounded up.
    size = asked.agg(F.sum((F.octet_length("text") + 1) / 2)).first()[0] or 0
    passes, found = int(size // PASS_TERMS) + 1, []
    for k in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).select("item", "text").collect()
        queries = [(item, sorted(set(terms_of(text)))) for item, text in rows]
        if queries or not k:
            found.append(_rank_items(docs.where("doc_id IS NOT NULL"), queries, top))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
