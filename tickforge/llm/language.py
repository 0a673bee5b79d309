"""Identify languages by fusing evidence from text, markup and address.

For each language, Bayes' rule combines how likely the text is under a model
of character triples, how likely its author declares what the markup says, and
how common the language is on the host.  Host frequencies are smoothed towards
those of the address suffix, and these towards the frequencies over all rows.
Texts that are unlikely in every known language are in an unknown one.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Where markup begins, and what ends each kind of it.
OPENING = re.compile(r"(?i)<(?:!--|(?:script|style)\b)?")
CLOSING = {
    "<!--": re.compile("-->"),
    "<script": re.compile(r"(?i)</script\s*>"),
    "<style": re.compile(r"(?i)</style\s*>"),
    "<": re.compile(">"),
}
ENTITY = re.compile(r"&[#\w]+;")
#: Counters of the model; triples share them by a hash.
BUCKETS = 1 << 18
#: Most hosts whose share of all rows is too large for one task.
LARGE_HOSTS = 256
#: Character triples of a text that count as independent evidence.
INDEPENDENT = 40.0


def visible_text(html: str) -> str:
    """The text between a page's tags, read once from tag to tag.

    A comment, script or style without an end is a tag like any other, and a
    ``<`` that no ``>`` follows is text.
    """
    pieces, start, at, unclosed = [], 0, 0, set()
    while "<" not in unclosed and (opening := OPENING.search(html, at)):
        at = opening.end()
        for kind in dict.fromkeys((opening[0].lower(), "<")):
            closing = None if kind in unclosed else CLOSING[kind].search(html, at)
            if closing:
                pieces.append(html[start : opening.start()])
                start = at = closing.end()
                break
            unclosed.add(kind)
    return ENTITY.sub(" ", " ".join([*pieces, html[start:]]))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code points of letters as they are, of other characters as 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def triples(text: str) -> np.ndarray:
    """Hashes of a text's character triples with a letter in the middle."""
    letters = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    hashes = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    return ((hashes ^ hashes >> 15) % BUCKETS)[letters[1:-1] > 0]


class Triples(NamedTuple):
    """Log-likelihoods of hashed triples, one column for each language.

    ``floors`` are the means over a text's triples below which it is not in
    the language: halfway from the language's own texts to triples at random.
    """

    languages: list[str]
    logs: np.ndarray
    floors: np.ndarray


def learn_triples(labelled: DataFrame, most_rows: int = 10_000, most_languages: int = 128) -> Triples:
    """Triple frequencies for each language of ``(text, language)`` rows.

    Fitted on about ``most_rows`` distinct texts of each language, chosen by a
    hash, or on all if it has fewer.  Rows without a language are left out.  The
    model knows the ``most_languages`` with the most texts; texts in others are
    in an unknown language.
    """
    rows = labelled.toDF("text", "language").where("text IS NOT NULL AND trim(language) <> ''")
    rows = rows.select("text", F.lower("language").alias("language"), F.xxhash64("text").alias("draw"))
    sizes = rows.groupBy("language").agg(F.approx_count_distinct("draw").alias("texts"))
    sizes = sizes.orderBy(F.desc("texts"), "language").limit(most_languages)
    drawn = F.pmod("draw", F.lit(1 << 30)) * F.col("texts") < F.lit(most_rows << 30)
    chosen = rows.join(F.broadcast(sizes), "language").where(drawn).select("text", "language")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                own = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                np.add.at(own, triples(text.as_py()), 1)
        for language, own in counts.items():
            used = np.flatnonzero(own)
            columns = [pa.array([language] * len(used)), pa.array(used, pa.int64()), pa.array(own[used], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    counts = chosen.mapInArrow(count, "language STRING, bucket BIGINT, n BIGINT")
    table = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["language"].unique())
    sums = np.full((BUCKETS, len(languages)), 0.5)
    buckets, columns, n = table["bucket"].to_numpy(int), table["language"].map(languages.index).to_numpy(int), table["n"].to_numpy()
    sums[buckets, columns] += n
    logs = np.log(sums / sums.sum(axis=0)).astype(np.float32)
    own = np.bincount(columns, n * logs[buckets, columns], len(languages)) / np.bincount(columns, n, len(languages))
    return Triples(languages, logs, (own - np.log(BUCKETS)) / 2)


def _largest(values: str) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int")


def identify_languages(
    rows: DataFrame,
    model: Triples,
    markup: bool = False,
    declared_right: float = 0.9,
    weight: float = 20.0,
    least_probability: float = 0.5,
) -> DataFrame:
    """The language of every row of ``(id, text, declared, suffix, host)``.

    Returns ``(id, language, probability, accepted)``.  ``markup`` says that
    the text is HTML, of which only the visible part counts.  A declaration
    is right with probability ``declared_right``; one outside the model's
    languages, or none, says nothing.  ``weight`` is how many rows of a host
    weigh as much as what its suffix suggests.  A row is accepted if its text
    has letters, is likely enough in some language of the model and the
    probability reaches ``least_probability``.  Without letters the other
    evidence still names a language; if the model knows no language, it is null.
    """
    count = len(model.languages)
    if not count:
        return rows.selectExpr("id", "string(null) AS language", "0D AS probability", "false AS accepted")

    def read(batches):
        for batch in batches:
            likelihoods, sizes, fits = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = triples(visible_text(text) if markup else text)
                likelihoods.append(model.logs[found].sum(axis=0, dtype=np.float64))
                sizes.append(float(len(found)))
                # The mean of few triples varies, by about 2 over the root of their number.
                least = len(found) * model.floors - 2 * np.sqrt(len(found))
                fits.append(len(found) > 0 and bool((likelihoods[-1] >= least).any()))
            measured = pa.array(likelihoods, pa.list_(pa.float64())), pa.array(sizes, pa.float64()), pa.array(fits, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], *measured],
                ["id", "declared", "suffix", "host", "likelihoods", "triples", "fits"],
            )

    strings = rows.select(
        F.col("id").cast("bigint"),
        F.col("text").cast("string"),
        F.lower(F.substring_index(F.col("declared").cast("string"), "-", 1)),
        F.coalesce(F.col("suffix").cast("string"), F.lit("")),
        F.coalesce(F.col("host").cast("string"), F.lit("")),
    )
    read_rows = strings.mapInArrow(
        read,
        "id BIGINT, declared STRING, suffix STRING, host STRING, likelihoods ARRAY<DOUBLE>, triples DOUBLE, fits BOOLEAN",
    )
    names = F.array(*map(F.lit, model.languages))
    known = F.array_contains(names, F.coalesce("declared", F.lit("")))
    wrong = (1 - declared_right) / max(count - 1, 1)
    said = F.transform(
        names,
        lambda n: F.when(~known, 0.0).when(n == F.col("declared"), float(np.log(declared_right))).otherwise(
            float(np.log(max(wrong, 1e-9)))
        ),
    )
    # Neighbouring triples repeat each other, so a long text counts as a shorter one.
    share = F.least(F.lit(1.0), INDEPENDENT / F.greatest("triples", F.lit(1.0)))
    evidence = F.zip_with(F.transform("likelihoods", lambda x: x * share), said, lambda a, b: a + b)
    seen = cut_lineage(read_rows.select("id", "suffix", "host", "fits", evidence.alias("evidence")))

    guesses = seen.where("fits").groupBy("suffix", "host", _largest("evidence").alias("guess")).count()

    def tally(*keys: str) -> DataFrame:
        by_guess = [F.sum(F.when(F.col("guess") == i + 1, F.col("count")).otherwise(0)) for i in range(count)]
        return guesses.groupBy(*keys).agg(F.array(*by_guess).alias("counts"), F.sum("count").alias("held"))

    everywhere = tally().first()
    held = everywhere["held"] or 0
    overall = F.array(*(F.lit((n + 1) / (held + count)) for n in (everywhere["counts"] if held else [0] * count)))

    def smoothed(above: Column) -> Column:
        return F.zip_with("counts", above, lambda n, p: (n + weight * p) / (F.col("held") + weight))

    suffixes = tally("suffix").select("suffix", smoothed(overall).alias("by_suffix"))
    hosts = tally("suffix", "host").join(suffixes, "suffix").select("suffix", "host", "held", smoothed(F.col("by_suffix")).alias("prior"))
    # Rows of large hosts stay where they are; there are at most LARGE_HOSTS such hosts.
    hosts = cut_lineage(hosts)
    large = F.broadcast(hosts.where(F.col("held") > held / LARGE_HOSTS).select("suffix", "host", "prior"))
    others = seen.join(large, ["suffix", "host"], "left_anti").join(hosts.drop("held"), ["suffix", "host"], "left")
    joined = others.unionByName(seen.join(large, ["suffix", "host"])).withColumn("prior", F.coalesce("prior", overall))
    logs = F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))
    best = joined.select("id", "fits", logs.alias("logs")).withColumn("best", F.array_max("logs"))
    sums = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    final = best.select("id", "fits", F.get(names, _largest("logs") - 1).alias("language"), (1 / sums).alias("probability"))
    accepted = F.col("fits") & (F.col("probability") >= least_probability)
    return final.select("id", "language", "probability", accepted.alias("accepted"))
