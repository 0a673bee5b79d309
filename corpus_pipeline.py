"""Clean a corpus and pack it for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it
keeps, with the same columns; the last returns packed pieces.  ``run`` writes
every stage's result under the session's shared folder and reads it back for
the next, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import new_run_dir
from tickforge.llm import decontaminate, jobs, line_dedup, packing, simhash
from tickforge.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    found = jobs.document_languages(docs)
    return docs.join(found.where("NOT accepted").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    left = line_dedup.without_repeats(docs, line_dedup.kept_lines(docs))
    return left.withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = decontaminate.leaked_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", distinct_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
