"""Document jobs: current versions, decoding, stored files, chunks, embeddings.

The indexing job reads the current version of every document object,
decodes it as UTF-8 (quarantining bodies that are not), splits it into
sentence chunks, embeds each chunk in bulk and appends the chunks to the
vector table under serial IDs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import EMBEDDING_DIM, new_run_dir, shared_dir
from tickforge.operators.chunks import append_vectors, duplicate_chunks, sentence_chunks as split_chunks, valid_embedding
from tickforge.operators.embed import HashingEncoder, embedding_column
from tickforge.sources.documents import decoded_documents, latest_versions, store_files, current_objects
from tickforge.sources.snapshots import SnapshotStore, read_appended
from tickforge.sources.tables import CHUNK_VECTOR_SCHEMA, read_if_present, read_table


def document_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current put of each stored document object."""
    return latest_versions(read_table(spark, root, "doc_objects"))


def read_documents(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Current documents decoded as UTF-8; undecodable ones go to ``quarantine``."""
    docs, bad = decoded_documents(read_table(spark, root, "doc_objects"))
    if quarantine:
        bad.write.mode("append").parquet(quarantine)
    return docs


def document_read(spark: SparkSession, root: str) -> DataFrame:
    """Current documents as text, with undecodable bodies quarantined."""
    run = new_run_dir(spark, "document_read")
    return read_documents(spark, root, posixpath.join(run, "quarantine"))


def document_store_write(spark: SparkSession, root: str) -> DataFrame:
    """Store every current document as a file named by its bucket and key."""
    shared_dir(spark)
    target = posixpath.join(new_run_dir(spark, "document_store"), "objects")
    written = store_files(current_objects(read_table(spark, root, "doc_objects")), target)
    return written.checkpoint(eager=True)


def sentence_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Sentence chunks of every current, decodable document."""
    return split_chunks(read_documents(spark, root), ["doc_key"])


def shared_document_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Sentence chunks of the shared documents table."""
    return split_chunks(read_table(spark, root, "documents"), ["doc_id"])


def embed_chunks(chunks: DataFrame, encoder_factory=HashingEncoder) -> DataFrame:
    return chunks.withColumn("embedding", embedding_column(F.col("content"), encoder_factory))


def chunk_embed(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence chunk with its embedding from the sentence encoder."""
    return embed_chunks(sentence_chunks(spark, root)).select("doc_key", "chunk_pos", "content", "embedding")


def append_to_vector_table(stored: DataFrame, chunks: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Append embedded chunks to the vector table; return its rows before and the new ones.

    The table is ``stored``, which is never rewritten, plus what earlier calls
    appended to the folder ``table``.  New rows get the IDs after the largest
    one; chunks with a wrong-sized embedding go to ``rejected`` beside them.
    """
    spark = stored.sparkSession
    folder = posixpath.join(table, "appended")
    before = stored.unionByName(read_if_present(spark, folder, CHUNK_VECTOR_SCHEMA))
    appended, rejected = append_vectors(before, chunks, EMBEDDING_DIM)
    rejected.write.mode("append").parquet(posixpath.join(table, "rejected"))
    new = posixpath.join(new_run_dir(spark, "new_vectors"), "rows")
    appended.write.parquet(new)
    added = spark.read.schema(CHUNK_VECTOR_SCHEMA).parquet(new)
    added.write.mode("append").parquet(folder)
    return before, added


def vector_append(
    spark: SparkSession, root: str, table: str | None = None, encoder_factory=HashingEncoder
) -> DataFrame:
    """Embedded chunks appended to the vector table under serial IDs.

    Returns the appended rows.  Runs that name the same ``table`` folder add
    to one table; without it the job starts a new one.
    """
    table = table or new_run_dir(spark, "vector_append")
    shared_dir(spark)
    chunks = embed_chunks(sentence_chunks(spark, root), encoder_factory)
    return append_to_vector_table(read_table(spark, root, "chunk_vectors"), chunks, table)[1]


def document_index_job(
    spark: SparkSession, root: str, table: str | None = None, encoder_factory=HashingEncoder
) -> DataFrame:
    """Read, chunk, embed and append every current document to the vector table.

    Returns the whole table, new rows included.  Undecodable documents and
    chunks with a wrong-sized embedding are quarantined in the ``table``
    folder, a new one unless given.
    """
    table = table or new_run_dir(spark, "document_index")
    shared_dir(spark)
    docs = read_documents(spark, root, posixpath.join(table, "quarantine"))
    chunks = embed_chunks(split_chunks(docs, ["doc_key"]), encoder_factory)
    before, added = append_to_vector_table(read_table(spark, root, "chunk_vectors"), chunks, table)
    return before.unionByName(added)


def _synced_vectors(base: DataFrame, store: SnapshotStore) -> DataFrame:
    """The vector table after all syncs: rows of each run, without those that later runs removed."""
    rows = base.withColumn("_run", F.lit(-1).cast("bigint")).unionByName(
        read_appended(store, "added", f"{CHUNK_VECTOR_SCHEMA}, batch_id BIGINT").withColumnRenamed("batch_id", "_run")
    )
    removed = read_appended(store, "removed", "id BIGINT, batch_id BIGINT")
    gone = (rows["id"] == removed["id"]) & (removed["batch_id"] > rows["_run"])
    return rows.join(removed, gone, "left_anti").drop("_run")


def index_sync(
    spark: SparkSession, root: str, table: str | None = None, encoder_factory=HashingEncoder
) -> DataFrame:
    """Bring the vector table in step with the current documents; return it whole.

    Sentences without a usable row are encoded and added, rows whose sentence
    is gone or that repeat another are removed, and all others stay as they
    are, as do rows without a document.  Each run commits what it added and
    removed to the folder ``table`` (a new one unless given), so the next run
    starts from there; the input table is never rewritten.  Undecodable
    documents and wrong-sized embeddings are kept beside them.
    """
    shared_dir(spark)
    store = SnapshotStore(spark, table or new_run_dir(spark, "index_sync"))
    base = read_table(spark, root, "chunk_vectors")
    rows = _synced_vectors(base, store)
    docs, undecodable = decoded_documents(read_table(spark, root, "doc_objects"))
    wanted = split_chunks(docs, ["doc_key"]).checkpoint()

    # Embeddings are checked where they are read and stay there.
    place = ["doc_key", "chunk_pos"]
    held = rows.where("doc_key IS NOT NULL").select("id", *place, "content", valid_embedding(F.col("embedding")).alias("usable"))
    held = held.checkpoint()
    kept = held.where("usable").join(wanted, [*place, "content"], "left_semi").groupBy(*place).agg(F.min("id").alias("id")).checkpoint()
    missing = wanted.join(kept, place, "left_anti")
    added, rejected = append_vectors(rows, embed_chunks(missing, encoder_factory), EMBEDDING_DIM)
    last = store.last_batch()
    run = 0 if last is None else last + 1
    changes = {"added": added, "removed": held.select("id").join(kept, "id", "left_anti")}
    tagged = {name: df.withColumn("batch_id", F.lit(run).cast("bigint")) for name, df in changes.items()}
    store.commit(run, {**tagged, "rejected": rejected, "undecodable": undecodable}, checked=True)
    return _synced_vectors(base, store)


def chunk_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Chunks that re-ingestion stored more than once."""
    return duplicate_chunks(read_table(spark, root, "chunk_vectors"))
