"""Nearest neighbours by largest inner product, with an inverted multi-index.

Both halves of every vector are quantised on their own, so a few centroids
per half give their square in cells.  A query ranks the centroids of each half
and walks pairs of them by summed distance, nearest first, with a heap, until
the cells it has met hold a given share of all vectors.  Every vector of those
cells is scored exactly.

Long vectors can have the largest inner products and still lie far away.  Each
half therefore gets one more component, which brings all indexed halves to the
same length and is 0 in queries: the nearest is then the one with the largest
inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Most vectors and most queries that one task scores against each other.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
HITS = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def kmeans(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spread rows of ``points``."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant for each point."""
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T


def levelled(points: np.ndarray, longest: float) -> np.ndarray:
    """``points`` with one more component, which makes every squared length ``longest``."""
    missing = np.maximum(longest - np.einsum("ij,ij->i", points, points), 0)
    return np.column_stack([points, np.sqrt(missing)])


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed half distances, nearest first, until they hold ``wanted`` vectors."""
    rows, columns = first.argsort(), second.argsort()
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, met, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(b) + int(columns[j])
        if sizes[cell]:
            met.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return met


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), np.float64)


def best_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` nearest of a block's vectors for each query, among the cells it met."""
    vectors = vectors.sort_values("cell", kind="stable")
    ids, cells, points = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy(), _matrix(vectors["embedding"])
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    stops = np.r_[starts[1:], len(cells)]
    found = []
    for k in range(0, len(queries), 64):
        part = queries.iloc[k : k + 64]
        asked, own = _matrix(part["embedding"]), part["query_id"].to_numpy()
        met = np.unpackbits(np.frombuffer(b"".join(part["cells"]), np.uint8).reshape(len(part), -1), axis=1)
        scores = np.full((len(part), len(ids)), -np.inf)
        for start, stop in zip(starts, stops):
            who = np.flatnonzero(met[:, cells[start]])
            if len(who):
                scores[who, start:stop] = asked[who] @ points[start:stop].T
        scores[own[:, None] == ids[None, :]] = -np.inf
        least = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(part), -np.inf)
        # Equal vectors may differ in a last bit here; the margin keeps all of them for the exact score.
        q, v = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + abs(np.nan_to_num(least, neginf=0))[:, None])) & (scores > -np.inf))
        exact = np.concatenate(
            [np.zeros(0), *((asked[q[i : i + 65536]] * points[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536))]
        )
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < top
        found.append(pd.DataFrame({"query_id": own[q[keep]], "vec_id": ids[v[keep]], "score": exact[keep]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero, non-finite or odd-sized vectors."""
    vectors = table.select(
        table[id_column].cast("bigint").alias("vec_id"), table[vector_column].cast("array<double>").alias("embedding")
    ).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (common["n"] if common else 0))


def nearest_vectors(
    table: DataFrame,
    queries: str = "vec_id % 20 = 0",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    top: int = 20,
    centroids: int = 32,
    share: float = 0.7,
    least: int = 1000,
    sample_rows: int = 20_000,
) -> DataFrame:
    """The ``top`` nearest other vectors of every vector that ``queries`` selects.

    Returns ``(query_id, rank, vec_id, score)``: the exact inner product in
    double precision, largest first, ties to the smaller id.  A query with
    fewer candidates gets them all.  Vectors that are null or zero, hold null
    or non-finite values, or differ in length from most take no part; nor do
    rows without an id.  Of an empty table nothing is returned.

    The centroids are fitted on at most ``sample_rows`` vectors, the first by
    a hash of their ids; all vectors are indexed.  ``share`` is the part of
    the vectors a query looks at, though never fewer than ``least``: vectors
    without clusters need much of it for a good recall, clustered ones little.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    if not sample.num_rows:
        return vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    points = _matrix(sample["embedding"].combine_chunks())
    half = points.shape[1] // 2
    squares = F.transform("embedding", lambda x: x * x)
    parts_of = F.slice(squares, 1, half), F.slice(squares, half + 1, points.shape[1])
    longest = tuple(vectors.agg(*(F.max(F.aggregate(p, F.lit(0.0), lambda a, x: a + x)) for p in parts_of)).first())
    books = tuple(
        kmeans(levelled(part, most), centroids) for part, most in zip((points[:, :half], points[:, half:]), longest)
    )
    columns = len(books[1])

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                first = distances(levelled(rows[:, :half], longest[0]), books[0]).argmin(axis=1)
                cells = first * columns + distances(levelled(rows[:, half:], longest[1]), books[1]).argmin(axis=1)
                yield batch.append_column("cell", pa.array(cells, pa.int64()))

    placed = cut_lineage(vectors.mapInArrow(place, "vec_id BIGINT, embedding ARRAY<DOUBLE>, cell BIGINT"))
    sizes = np.zeros(len(books[0]) * columns, np.int64)
    for cell, count in placed.groupBy("cell").count().collect():  # at most one row for each cell
        sizes[cell] = count
    wanted = max(int(np.ceil(share * sizes.sum())), least, top + 1)

    # Neighbouring rows of cells share a block; a row with more vectors than a block holds has several.
    rows = sizes.reshape(-1, columns).sum(axis=1)
    blocks, first_block, parts = 0, [], []
    filled = BLOCK_VECTORS
    for n in rows.tolist():
        if filled + n > BLOCK_VECTORS:
            blocks, filled = blocks + (parts[-1] if parts else 0), 0
        filled += n
        first_block.append(blocks)
        parts.append(max(1, -(-n // BLOCK_VECTORS)))

    def visit(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            asked = _matrix(batch.column(1))
            zero = np.zeros(len(asked))
            near = [
                distances(np.column_stack([part, zero]), book) for part, book in zip((asked[:, :half], asked[:, half:]), books)
            ]
            met_cells, met_blocks = [], []
            for a, b in zip(*near):
                met = np.array(nearest_cells(a, b, sizes, wanted))
                flags = np.zeros(len(sizes), np.uint8)
                flags[met] = 1
                met_cells.append(np.packbits(flags).tobytes())
                met_blocks.append(
                    sorted({first_block[r] + p for r in set((met // columns).tolist()) for p in range(parts[r])})
                )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(met_cells, pa.binary()),
                    pa.array(met_blocks, pa.list_(pa.int64())),
                ],
                ["query_id", "embedding", "cells", "blocks"],
            )

    asked = placed.where(queries).select("vec_id", "embedding")
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.repartition(F.xxhash64("vec_id")).mapInArrow(
        visit, "query_id BIGINT, embedding ARRAY<DOUBLE>, cells BINARY, blocks ARRAY<BIGINT>"
    )
    asked = asked.select(
        "query_id", "embedding", "cells", F.explode("blocks").alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("query_group"),
    )
    row = (F.col("cell") / columns).cast("int")
    start = F.element_at(F.array(*map(F.lit, first_block)), row + 1)
    spread = F.element_at(F.array(*map(F.lit, parts)), row + 1)
    members = placed.select(
        "vec_id", "embedding", "cell", (start + F.pmod(F.xxhash64("vec_id"), spread)).cast("bigint").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("query_group"),
    )

    def score(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(left, right, top)

    keys = ["block", "query_group"]
    hits = members.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(score, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
