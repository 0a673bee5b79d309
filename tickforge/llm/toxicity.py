"""Score documents for toxicity with a weighted lexicon.

Texts are folded first: look-alike letters, accents and digits that stand for
letters become plain letters.  The lexicon holds words and beginnings of words
that labelled toxic documents use far more often than clean ones.  An
Aho-Corasick automaton finds all entries in one pass over the whole text,
hits inside an exception phrase do not count, and the summed weights are set
against the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Characters and the plain letters they are read as.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "à": "a", "á": "a", "â": "a", "ä": "a", "ç": "c", "è": "e", "é": "e", "ê": "e", "ë": "e",
    "í": "i", "î": "i", "ï": "i", "ñ": "n", "ó": "o", "ô": "o", "ö": "o", "ù": "u", "ú": "u", "û": "u", "ü": "u",
}
#: Phrases in which an insult is none.
EXCEPTIONS = ("pathetic fallacy", "idiot proof", "pond scum", "class clown")

#: Lengths of the beginnings of words that may become entries.
BEGINNINGS = range(4, 8)


@lru_cache(maxsize=1)
def _folds() -> np.ndarray:
    """For each code point the character it is read as; a space if it is no letter."""
    plain = np.full(0x110000, ord(" "), np.uint16)
    for code in range(0x10000):
        letter = chr(code).lower()
        letter = LOOKALIKES.get(letter, letter)
        if letter.isalnum() and len(letter) == 1:
            plain[code] = ord(letter)
    return plain


def fold(text: str) -> str:
    """Lower-case words in plain letters, with a space before, between and after."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    return _folds()[codes].tobytes().decode("utf-16-le", "replace")


class Lexicon(NamedTuple):
    """Entries with weights, and the curve from density to probability.

    An entry starts with a space; one that ends with a space is a whole word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    bias: float = 0.0
    slope: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        if len(found):
            found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of a text's hits over the logarithm of its length in words."""
    if not len(automaton):
        return 0.0
    folded = fold(text)
    hits, free = [], []
    for end, (length, weight) in automaton.iter(folded):
        (free if weight is None else hits).append((end + 1 - length, end + 1, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in free))
    return total / math.log(folded.count(" ") + 8)


def _probability(density: float, lexicon: Lexicon) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, lexicon.bias + lexicon.slope * density))))


def _terms(text: str) -> set[str]:
    terms = set()
    for word in set(fold(text).split()):
        terms.add(f" {word} ")
        terms.update(f" {word[:n]}" for n in BEGINNINGS if len(word) > n)
    return terms


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Bias and slope by Newton's method; ``penalty`` keeps separable data finite."""
    design, weights = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + penalty * len(y) * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * len(y) * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def learn_lexicon(
    labelled: DataFrame,
    exceptions: tuple[str, ...] = EXCEPTIONS,
    least_evidence: float = 14.0,
    least_odds: float = 3.0,
    most_entries: int = 2000,
) -> Lexicon:
    """A lexicon from ``(text, toxic)`` rows.

    The logarithm of an entry's odds is at least ``least_odds``, and that of
    the chance to meet its texts' labels by accident at most
    ``-least_evidence``, which a million terms rarely reach; an entry that begins
    with another one adds nothing and is left out.  At most ``most_entries``
    are kept.  Without toxic or without clean rows the lexicon is empty.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")), F.col("toxic").cast("int")).where("toxic IN (0, 1)")

    def count(batches):
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic].update(_terms(text.as_py()))
                counts[toxic][""] += 1
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    counts = labelled.mapInArrow(count, "term STRING, clean BIGINT, toxic BIGINT")
    totals = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = cut_lineage(totals.where("toxic > 2 OR term = ''"))
    sizes = totals.where("term = ''").first()
    if not sizes or not sizes["clean"] or not sizes["toxic"]:
        return Lexicon({}, exceptions)
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    share = sizes["toxic"] / (sizes["toxic"] + sizes["clean"])
    odds = F.log((toxic + 0.5) / (sizes["toxic"] + 1)) - F.log((clean + 0.5) / (sizes["clean"] + 1))
    evidence = toxic * F.log(toxic / both / share) + clean * F.log(F.greatest(clean, F.lit(1)) / both / (1 - share))
    strong = totals.where("term <> ''").select("term", odds.alias("odds"), evidence.alias("evidence"))
    strong = strong.where((F.col("odds") >= least_odds) & (F.col("evidence") >= least_evidence))
    strong = strong.orderBy(F.desc("evidence"), F.length("term"), "term")
    weights: dict[str, float] = {}
    for row in strong.limit(most_entries).collect():
        if not any(row["term"].startswith(entry) for entry in weights):
            weights[row["term"]] = row["odds"]
    lexicon = Lexicon(weights, exceptions)

    def measure(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            marks = [density(t.as_py(), automaton) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.float64()), batch.column(1)], ["density", "toxic"])

    marks = labelled.mapInArrow(measure, "density DOUBLE, toxic INT").toPandas()
    bias, slope = _logistic(marks["density"].to_numpy(), marks["toxic"].to_numpy())
    return lexicon._replace(bias=bias, slope=slope)


def sampled_labels(docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = 10_000) -> DataFrame:
    """``(text, toxic)`` of at most ``most_rows`` labelled documents, the first by a hash of their ids."""
    rows = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, score)`` of every row: the probability that its text is toxic.

    Null and empty texts score like texts without a hit.
    """

    def score(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            scores = [_probability(density(t.as_py() or "", automaton), lexicon) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    columns = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string"))
    return columns.mapInArrow(score, "doc_id BIGINT, score DOUBLE")
