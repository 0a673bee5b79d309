"""A stored search index over documents' vectors that grows with its table.

Vectors are dealt to lists by their nearest centroid, and each list is a
partition of the stored table, so a search reads only the lists near its
questions.  A sync adds vectors that are new and notes those that are gone;
centroids are fitted once.  Questions travel to the tasks that read the
vectors, which keep the best documents of each, so no vector is shuffled.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.config import EMBEDDING_DIM, shared_dir
from tickforge.operators.search import unusable_reason
from tickforge.sources.snapshots import SnapshotStore, read_appended
from tickforge.sources.tables import read_if_present

#: Most vectors that the centroids are fitted on, and most lists.
SAMPLE_ROWS = 20_000
MOST_LISTS = 1024
#: Questions that are sent to every task at a time.
QUESTIONS = 10_000
_ROWS = "id BIGINT, content STRING, doc_key STRING, vec ARRAY<FLOAT>"
_HITS = "question_id BIGINT, doc_key STRING, chunk_id BIGINT, content STRING, similarity DOUBLE, list INT"


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    return centres


def sampled(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows whose ids have the smallest hashes.

    The last of them is found among ids alone, so that no task passes on or
    gathers other columns of rows that are not in the sample.
    """
    place = F.struct(F.xxhash64("id").alias("hash"), "id")
    places = rows.select(place.alias("place")).orderBy("place").limit(count)
    last = places.agg(F.max("place.hash"), F.max_by("place.id", "place")).first()
    return rows.where(place <= F.struct(F.lit(last[0]).cast("bigint"), F.lit(last[1]).cast("bigint")))


class DocumentIndex:
    """The index in ``folder``; vectors come as ``(id, content, doc_key, vec)``."""

    def __init__(self, spark: SparkSession, folder: str, dim: int = EMBEDDING_DIM):
        shared_dir(spark)
        self.spark = spark
        self.folder = folder
        self.dim = dim
        self.store = SnapshotStore(spark, posixpath.join(folder, "runs"))

    def rows(self) -> DataFrame:
        """All indexed vectors with their ``list`` and the ``run`` that added them."""
        stored = read_if_present(self.spark, posixpath.join(self.folder, "lists"), f"{_ROWS}, run BIGINT, list INT")
        last = self.store.last_batch()
        removed = read_appended(self.store, "removed", "id BIGINT, batch_id BIGINT")
        gone = (stored["id"] == removed["id"]) & (removed["batch_id"] > stored["run"])
        return stored.where(F.col("run") <= (-1 if last is None else last)).join(removed, gone, "left_anti")

    def _centroids(self) -> np.ndarray | None:
        path = posixpath.join(self.folder, "centroids")
        found = read_if_present(self.spark, path, "list INT, vec ARRAY<DOUBLE>").orderBy("list").collect()
        return np.array([r["vec"] for r in found]) if found else None

    def sync(self, vectors: DataFrame) -> None:
        """Add the vectors that the index lacks, and take out those that ``vectors`` lacks.

        Rows without a document and vectors that have no direction are not indexed.
        """
        usable = vectors.where(F.col("doc_key").isNotNull() & unusable_reason(F.col("vec"), self.dim).isNull())
        held = self.rows().select("id")
        new = usable.select("id", "content", "doc_key", F.col("vec").cast("array<float>").alias("vec")).join(held, "id", "left_anti")
        centres = self._centroids()
        if centres is None:
            sample = sampled(new, SAMPLE_ROWS).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vec").toArrow()["vec"]
            if not len(sample):
                return
            lists = min(MOST_LISTS, len(sample), max(1, int(new.count() ** 0.5)))
            centres = fit_centroids(_unit(sample), lists)
            listed = [(i, c.tolist()) for i, c in enumerate(centres)]
            self.spark.createDataFrame(listed, "list INT, vec ARRAY<DOUBLE>").coalesce(1).write.mode("overwrite").parquet(
                posixpath.join(self.folder, "centroids")
            )

        def deal(batches):
            for batch in batches:
                if batch.num_rows:
                    nearest = (_unit(batch["vec"]) @ centres.T).argmax(axis=1)
                    yield batch.append_column("list", pa.array(nearest, pa.int32()))

        last = self.store.last_batch()
        run = 0 if last is None else last + 1
        dealt = new.mapInArrow(deal, f"{_ROWS}, list INT").hint("rebalance", "list")
        dealt.write.mode("overwrite").partitionBy("list").parquet(posixpath.join(self.folder, "lists", f"run={run}"))
        removed = held.join(usable.select("id"), "id", "left_anti").withColumn("batch_id", F.lit(run).cast("bigint"))
        self.store.commit(run, {"removed": removed}, checked=True)

    def _hits(self, ids: np.ndarray, asked: np.ndarray, near: np.ndarray, documents: int) -> DataFrame:
        """Each task's best documents for questions that look at the lists ``near``, a row of flags each."""
        wanted = np.flatnonzero(near.any(axis=0)).tolist()

        def score(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                lists, docs = batch["list"].to_numpy(), np.array(batch["doc_key"].to_pylist(), object)
                scores = np.where(near[:, lists], asked @ _unit(batch["vec"]).T, -np.inf)
                found = []
                for q, row in enumerate(scores):
                    best: set = set()
                    for i in np.argsort(-row, kind="stable"):
                        if row[i] == -np.inf or len(best) == documents:
                            break
                        if docs[i] not in best:
                            best.add(docs[i])
                            found.append((q, i))
                q, i = np.array(found, np.int64).reshape(-1, 2).T
                rows = batch.take(pa.array(i))
                columns = [pa.array(ids[q]), rows["doc_key"], rows["id"], rows["content"], pa.array(scores[q, i]), rows["list"]]
                yield pa.RecordBatch.from_arrays(columns, ["question_id", "doc_key", "chunk_id", "content", "similarity", "list"])

        rows = self.rows().where(F.col("list").isin(wanted)).select("id", "content", "doc_key", "vec", "list")
        best = F.struct("similarity", (-F.col("chunk_id")).alias("first"))
        by_document = rows.mapInArrow(score, _HITS).groupBy("question_id", "doc_key").agg(
            *(F.max_by(c, best).alias(c) for c in ("chunk_id", "content", "list")), F.max("similarity").alias("similarity")
        )
        order = Window.partitionBy("question_id").orderBy(F.desc("similarity"), "doc_key")
        return by_document.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= documents)

    def _blocks(self, questions: DataFrame):
        """Ids and unit vectors of the usable questions, a bounded number at a time."""
        usable = questions.where(unusable_reason(F.col("vec"), self.dim).isNull()).select("qid", "vec")
        blocks = usable.count() // QUESTIONS + 1
        for k in range(blocks):
            rows = usable.where(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == k).toArrow().combine_chunks()
            if rows.num_rows:
                yield rows["qid"].to_numpy(), _unit(rows["vec"])

    def tune(self, questions: DataFrame, documents: int = 2, recall: float = 0.97) -> int:
        """Note how many lists questions must look at to find ``recall`` of the documents due.

        Compares at most a few hundred ``questions`` with all vectors.
        """
        centres, needed = self._centroids(), [1]
        sample = questions.orderBy(F.xxhash64("qid")).limit(200)
        for ids, asked in self._blocks(sample) if centres is not None else ():
            places = (-(asked @ centres.T)).argsort(axis=1).argsort(axis=1)
            at = {q: i for i, q in enumerate(ids.tolist())}
            hits = self._hits(ids, asked, np.ones(places.shape, bool), documents).select("question_id", "list").collect()
            needed += [int(places[at[q], where]) + 1 for q, where in hits]
        lists = int(np.quantile(needed, recall, method="higher"))
        self.spark.createDataFrame([(lists,)], "lists INT").coalesce(1).write.mode("overwrite").parquet(posixpath.join(self.folder, "tuned"))
        return lists

    def search(self, questions: DataFrame, documents: int = 2) -> DataFrame:
        """The ``documents`` best matching documents of each question ``(qid, vec)``.

        Returns ``(question_id, rank, doc_key, chunk_id, content, similarity)``
        with the document's most similar chunk among the lists looked at.
        """
        found = self.spark.createDataFrame([], f"{_HITS}, rank INT")
        centres = self._centroids()
        tuned = read_if_present(self.spark, posixpath.join(self.folder, "tuned"), "lists INT").first()
        for ids, asked in self._blocks(questions) if centres is not None else ():
            places = (-(asked @ centres.T)).argsort(axis=1).argsort(axis=1)
            found = found.unionByName(self._hits(ids, asked, places < (tuned["lists"] if tuned else len(centres)), documents))
        return found.select("question_id", "rank", "doc_key", "chunk_id", "content", "similarity")
