"""Document and search jobs against reference SQL and worked cases."""

import pytest
from tests.conftest import data_dir
from tickforge.functions.text import sentence_pieces
from tickforge.plans import documents


def test_sentence_pieces_worked_cases(spark):
    texts = ["\n One.  Two\nlines.. Pi is 3.14! Ok? .\t", "no dot", " a\u001f.", "...", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(sentence_pieces(df["text"])).collect()]
    assert got == [["One", "Two\nlines", "Pi is 3", "14! Ok?"], ["no dot"], ["a"], [], None]


def test_stored_files_read_back(spark):
    from tickforge.sources.connectors import read_object_files
    from tickforge.sources.documents import current_objects
    from tickforge.sources.tables import read_table

    root = data_dir("sf0.01")
    written = documents.document_store_write(spark, root)
    target_rows = written.collect()
    assert len(target_rows) == documents.document_latest_versions(spark, root).count()
    # Find the folder the job wrote to from one stored file, then compare bytes.
    objects = current_objects(read_table(spark, root, "doc_objects")).select("bucket", "object_key", "body")
    base = spark.conf.get("spark.checkpoint.dir")
    import glob
    import os

    folders = sorted(glob.glob(os.path.join(base, "tickforge", "document_store-*", "objects")), key=os.path.getmtime)
    back = read_object_files(spark, folders[-1])
    assert back.exceptAll(objects).count() == 0 and objects.exceptAll(back).count() == 0


def test_files_without_content_read_back(spark, tmp_path):
    from tickforge.sources.connectors import read_object_files
    from tickforge.sources.documents import store_files

    rows = [("a", "x/empty.txt", b""), ("a", "full.txt", b"text"), ("b", "empty.txt", b"")]
    written = store_files(spark.createDataFrame(rows, "bucket STRING, object_key STRING, body BINARY"), str(tmp_path))
    assert written.count() == 3
    back = read_object_files(spark, str(tmp_path)).collect()
    assert sorted((r["bucket"], r["object_key"], bytes(r["body"])) for r in back) == sorted(rows)
