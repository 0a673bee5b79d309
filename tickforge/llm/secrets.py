"""Find credentials in documents and tell live-looking ones from copied examples.

Patterns give candidates with their places.  A value is then judged by who
holds it: the distinct documents and the distinct owners in the whole corpus.
A credential that several owners carry was copied from somewhere, such as a
manual; one that a single owner carries looks live.  Copies of one text have
one owner, since copying a document does not make its secrets examples.  Tokens that no pattern
names are too common to report by their shape, so they count only if they
look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Name, pattern, group that holds the value and its least length, in the order in which spans at one place are listed.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long tokens with small letters, capitals and digits, reported only by ownership.
BARE = (
    "bare",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}",
    0,
    20,
)


def _needed(kind: str, text: Column) -> Column:
    """A cheap condition that every text with a match fulfils."""
    if kind == "assign":
        return text.contains("=") | text.contains(":")
    return text.contains("AKIA") if kind == "access" else F.lit(True)


def spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of a pattern's leftmost matches whose value is long enough.

    Built-in functions give matches without their places.  The text between
    the matches has the lengths that are missing, so a running sum over both
    yields the places, in code points.
    """
    expression = F.lit(pattern)
    matches = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
    )
    none = "array<struct<start:int,kind_order:int,end:int,kind:string,value:bigint>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("found"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(
            begin.alias("start"),
            F.lit(order).alias("kind_order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(m["value"]).alias("value"),
        )
        long_enough = F.length(m["value"]) >= least
        found = F.when(long_enough, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(F.coalesce(end, done["at"]).alias("at"), found.alias("found"))

    places = F.aggregate(matches, start, step, lambda done: done["found"])
    return F.when(_needed(kind, text) & text.rlike(pattern), places).otherwise(F.array().cast(none))


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    example_owners: int = 2,
) -> DataFrame:
    """Each document's credential spans with the verdict on each.

    Returns ``(doc_id, spans)``, one row for each row of ``docs``; a span is
    ``(start, kind_order, end, kind, documents, owners, live)``, ordered by
    place, in code points with the end exclusive.  A value looks live if
    fewer than ``example_owners`` distinct owners hold it; a null owner is
    no owner, and equal texts all belong to the smallest of theirs.  Null and empty texts have no spans.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    found = [spans(text, n, *pattern) for n, pattern in enumerate((*PATTERNS, BARE))]
    scanned = docs.select(
        docs[id_column].alias("doc_id"),
        docs[owner_column].alias("owner"),
        F.xxhash64(text).alias("copy"),
        F.concat(*found).alias("found"),
    )
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()))
    held = scanned.where(F.size("found") > 0).select("row", "doc_id", "owner", "copy", F.inline("found"))
    documents = held.groupBy("value").agg(F.count_distinct("doc_id").alias("documents"))
    texts = held.groupBy("value", "copy").agg(F.min("owner").alias("owner"))
    owners = texts.groupBy("value").agg(F.count_distinct("owner").alias("owners"))
    judged = held.join(documents.join(owners, "value"), "value").withColumn("live", F.col("owners") < example_owners)
    judged = judged.where((F.col("kind") != BARE[0]) | F.col("live"))
    span = F.struct("start", "kind_order", "end", "kind", "documents", "owners", "live")
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    rows = scanned.select("row", "doc_id").join(listed, "row", "left")
    kind = listed.schema["spans"].dataType
    return rows.select("doc_id", F.coalesce("spans", F.array().cast(kind)).alias("spans"))
