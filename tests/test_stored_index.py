"""The stored document index against scoring every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.operators.stored_index import DocumentIndex, sampled
from tickforge.sources.tables import read_table


def best_documents(chunks, questions, documents=2):
    """``{question: {document: score}}`` of the documents due."""
    rows = [r for r in chunks if r["doc_key"] is not None and r["vec"] is not None and any(r["vec"])]
    points = np.array([r["vec"] for r in rows], float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    due = {}
    for q in questions:
        if q["vec"] is not None:
            scores: dict = {}
            for r, s in zip(rows, points @ np.array(q["vec"], float) / np.linalg.norm(q["vec"])):
                scores[r["doc_key"]] = max(s, scores.get(r["doc_key"], -2))
            due[q["qid"]] = dict(sorted(scores.items(), key=lambda x: -x[1])[:documents])
    return due


def recall(found, due) -> float:
    hits = sum(any(r["similarity"] >= s - 1e-9 for r in found if r["question_id"] == q) for q, d in due.items() for s in d.values())
    return hits / sum(map(len, due.values()))


def test_an_index_grown_step_by_step(spark, tmp_path):
    root = data_dir("sf0.1")
    chunks = read_table(spark, root, "chunk_vectors").withColumnRenamed("embedding", "vec")
    questions = read_table(spark, root, "search_questions").select(F.col("question_id").alias("qid"), F.col("embedding").alias("vec"))
    index = DocumentIndex(spark, str(tmp_path))
    index.sync(chunks.where("id % 3 > 0"))
    lists = index.tune(questions)
    centres = index._centroids()
    files = set(index.rows().inputFiles())
    index.sync(chunks.where("id % 5 > 0"))
    assert np.array_equal(centres, index._centroids()) and files < set(index.rows().inputFiles())
    held = chunks.where("id % 5 > 0").collect()
    assert {r["id"] for r in index.rows().select("id").collect()} == {
        r["id"] for r in held if r["doc_key"] is not None and r["vec"] is not None and any(r["vec"])
    }
    found = index.search(questions).collect()
    due = best_documents(held, questions.collect())
    assert lists < len(centres) and recall(found, due) >= 0.9
    assert all(r["chunk_id"] % 5 for r in found) and len({(r["question_id"], r["doc_key"]) for r in found}) == len(found)
    one = index.search(questions.where("vec IS NOT NULL").limit(1))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "list#" in plan.split("PartitionFilters", 1)[1][:200]


def test_only_sampled_rows_leave_their_tasks(spark):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "array(float(id)) AS vec")
    order = F.xxhash64("id"), F.col("id")
    due = [r["id"] for r in rows.orderBy(*order).limit(50).collect()]
    picked = sampled(rows, 50)
    assert [r["id"] for r in picked.orderBy(*order).collect()] == due
    assert sampled(rows, 5000).count() == 4000
    assert sampled(rows.limit(0), 50).count() == 0
