"""Jobs over whole tables against plain Python versions, and accuracy on rows not learned from."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.llm import jobs, language
from tickforge.sources.tables import read_table

KINDS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def test_named_secrets_are_those_of_a_plain_search(spark):
    root, found = data_dir("sf0.01"), 0
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, root, "documents").collect()}
    rows = jobs.document_secrets(spark, root).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, least)) in enumerate(KINDS.items())
            for m in re.finditer(pattern, texts[r["doc_id"]])
            if len(m[1]) >= least
        ]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        listed = [s[2] for s in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
        found += len(spans)
    assert found


def fingerprint(text: str | None) -> int:
    """SimHash of a text's four-word shingles, bit by bit."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicates_are_those_of_all_pairs(spark):
    root = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, root, "documents").collect()}
    ids = sorted(texts)
    prints = np.array([fingerprint(texts[i]) for i in ids], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    smallest = np.arange(len(ids))
    while True:
        reached = np.where(near, smallest[None, :], len(ids)).min(axis=1)
        if (reached == smallest).all():
            break
        smallest = reached
    expected = {i: (f"{p:016x}", ids[s]) for i, p, s in zip(ids, prints.tolist(), smallest.tolist())}
    rows = jobs.near_duplicate_documents(spark, root).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == expected and len(rows) == len(ids)
    assert any(i != component for i, (_, component) in expected.items())


def test_languages_are_told_by_text_alone(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").where("lang IS NOT NULL AND length(text) >= 40")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_triples(docs.where(~held_out).select("text", "lang"))
    hidden = docs.where(held_out).selectExpr(
        "doc_id AS id", "text", "string(null) AS declared", "'' AS suffix", "string(null) AS host"
    )
    told = language.identify_languages(hidden, model).join(docs.select(F.col("doc_id").alias("id"), "lang"), "id")
    right, count = told.agg(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert count > 50 and right >= 0.9 * count
