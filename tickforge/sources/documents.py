"""Document objects: current versions, UTF-8 text, and files named by key.

Objects are puts of ``(bucket, object_key, body)``; a later put of a key
replaces the earlier one (ties by the larger version ID).  The current
version is found with a hash aggregate over a packed (time, version) key
that carries no bodies; bodies then join back by their unique version ID,
so they cross the network at most once.
"""

from __future__ import annotations

import posixpath
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.timekeys import time_id_key

OBJECT_KEY = ["bucket", "object_key"]


def latest_versions(objects: DataFrame) -> DataFrame:
    """One row per (bucket, object_key): its newest put, without the body."""
    k = time_id_key(F.col("last_modified"), F.col("version_id"))
    return objects.groupBy(*OBJECT_KEY).agg(
        F.max_by("version_id", k).alias("version_id"),
        F.max_by("last_modified", k).alias("last_modified"),
        F.max_by(F.octet_length("body").cast("bigint"), k).alias("n_bytes"),
    )


def current_objects(objects: DataFrame) -> DataFrame:
    """Newest put of each key with its body."""
    latest = latest_versions(objects).select("version_id")
    return objects.join(latest, "version_id", "left_semi")


def doc_key(bucket, object_key):
    return F.concat(bucket, F.lit("/"), object_key)


def decoded_documents(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantined) from current objects.

    Documents are ``(doc_key, text)`` with the body decoded as UTF-8,
    unchanged.  Bodies that are not valid UTF-8 are quarantined with their
    key and version.
    """
    cur = current_objects(objects).select(
        doc_key(F.col("bucket"), F.col("object_key")).alias("doc_key"),
        "version_id",
        F.col("body").cast("string").alias("_text"),
    )
    valid = F.is_valid_utf8("_text")
    docs = cur.filter(valid).select("doc_key", F.col("_text").alias("text"))
    bad = cur.filter(~valid).select("doc_key", "version_id", F.lit("invalid_utf8").alias("reason"))
    return docs, bad


def _safe_key(key: str) -> bool:
    parts = key.split("/")
    return bool(key) and not key.startswith("/") and all(p not in ("", ".", "..") for p in parts)


def store_files(objects: DataFrame, root: str) -> DataFrame:
    """Write each row's body to ``root/bucket/object_key``, replacing any file.

    Writes happen inside the tasks (each file goes to a temporary name next
    to its target and is moved into place, so a reader never sees half a
    file and a rerun replaces rather than duplicates).  Returns the lazy
    ``(bucket, object_key, n_bytes)`` rows of files written; callers run it
    once (e.g. with ``checkpoint``) so every file is written exactly once.
    Keys that name no file below their bucket folder, such as ``a//b`` or one
    that ends in ``/``, are refused; their rows have a null ``n_bytes``.
    """

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            out = []
            for bucket, key, body in zip(pdf["bucket"], pdf["object_key"], pdf["body"]):
                if not (_safe_key(bucket) and _safe_key(key)):
                    out.append((bucket, key, None))
                    continue
                target = posixpath.join(base, bucket, key)
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                temp = f"{target}.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp) as stream:
                    stream.write(bytes(body))
                filesystem.move(temp, target)
                out.append((bucket, key, len(body)))
            yield pd.DataFrame(out, columns=["bucket", "object_key", "n_bytes"]).astype({"n_bytes": "Int64"})

    return objects.select("bucket", "object_key", "body").mapInPandas(
        write, "bucket STRING, object_key STRING, n_bytes BIGINT"
    )
