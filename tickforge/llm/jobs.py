"""Jobs that apply the operators to whole tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (
    decontaminate,
    language,
    lexical_search,
    line_dedup,
    manifest,
    maxent,
    multi_index,
    packing,
    passage_dedup,
    secrets,
    simhash,
    toxicity,
    vector_dedup,
)
from tickforge.sources.tables import read_table


def word_tokenizer() -> str:
    """The word-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return multi_index.nearest_vectors(read_table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages they hold."""
    return decontaminate.leaked_passages(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, and how many of them look live."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    kinds = [name for name, *_ in secrets.PATTERNS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    named = F.filter("spans", lambda s: s["kind_order"] < len(kinds))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(listed(named), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"),
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside a held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn_lexicon(toxicity.sampled_labels(docs, labels, ~held_out))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """``(id, language, probability, accepted)`` of documents, with the source as host."""
    model = language.learn_triples(docs.select("text", "lang"))
    rows = docs.selectExpr("doc_id AS id", "text", "lang AS declared", "'' AS suffix", "source AS host")
    return language.identify_languages(rows, model)


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(id, language, probability, accepted)`` of web pages."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    opening = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*", 0)
    rows = pages.select(
        F.col("page_id").alias("id"),
        F.col("html").alias("text"),
        F.regexp_extract(opening, r"""(?i)\blang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )
    return language.identify_languages(rows, language.learn_triples(labelled), markup=True)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and of every web page."""
    docs, pages = read_table(spark, root, "documents"), read_table(spark, root, "pages")
    found = document_languages(docs).selectExpr("id AS doc_id", "bigint(null) AS page_id", "language", "probability", "accepted")
    return found.unionByName(
        page_languages(pages, docs.select("text", "lang")).selectExpr(
            "bigint(null) AS doc_id", "id AS page_id", "language", "probability", "accepted"
        )
    )


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines each document keeps when near-equal lines stay only where they come first.

    Returns ``(doc_id, n_kept, kept)``, also for documents that keep none.
    """
    docs = read_table(spark, root, "documents")
    kept = docs.select("doc_id").join(line_dedup.kept_lines(docs), "doc_id", "left")
    numbers = F.coalesce("kept", F.array().cast("array<int>"))
    return kept.select("doc_id", F.size(numbers).alias("n_kept"), numbers.alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a model that a seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = maxent.score_texts(read_table(spark, root, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of earlier ones, and what is left."""
    found = passage_dedup.without_repeated_passages(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, and whether they notice a changed row.

    Every seventh document or so, by a hash of its id, is checked with one
    character too many in ``n_chars``.
    """
    docs = read_table(spark, root, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(tampered, leaf(F.col("n_chars").cast("decimal(20,0)") + 1))
    found = manifest.dataset_manifest(docs, leaf(F.col("n_chars")), F.col("lang"), claimed)
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of each vector among those with its label; one of each group is kept."""
    groups = vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
